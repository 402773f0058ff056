WITH points AS (
    SELECT run_id, epoch, label, logit + 0 AS cut, is_true FROM validation_cells
    UNION ALL
    SELECT DISTINCT run_id, epoch, label, 0, NULL::BOOLEAN FROM validation_cells
), judged AS (
    SELECT
        *,
        coalesce(
            2 * count(*) FILTER (is_true) OVER above / nullif(
                count(is_true) OVER above + count(*) FILTER (is_true) OVER (PARTITION BY run_id, epoch, label), 0),
            0) AS f1
    FROM points
    WINDOW above AS (
        PARTITION BY run_id, epoch, label ORDER BY cut DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
)
SELECT
    run_id, epoch, label,
    first(cut ORDER BY f1 DESC, abs(cut), cut DESC) AS best_logit,
    1 / (1 + exp(least(-best_logit, 709))) AS threshold,
    max(f1) AS best_f1,
    max(f1) FILTER (cut = 0) AS default_f1
FROM judged
GROUP BY run_id, epoch, label
