WITH decided AS (
    SELECT *, confidence > threshold_pct / 100 AS predicted
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct FROM validation_cells)
), per_label AS (
    SELECT
        run_id, epoch, threshold_pct,
        count(*) FILTER (predicted AND is_true) AS tp,
        count(*) FILTER (predicted AND NOT is_true) AS fp,
        count(*) FILTER (NOT predicted AND is_true) AS fn,
        count(*) FILTER (NOT predicted AND NOT is_true) AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS label_precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS label_recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS label_f1
    FROM decided
    GROUP BY run_id, epoch, threshold_pct, label
), per_example AS (
    SELECT
        run_id, epoch, threshold_pct,
        bool_and(predicted = is_true) AS all_right,
        count(*) FILTER (predicted) AS found
    FROM decided
    GROUP BY run_id, epoch, threshold_pct, entry_id
), matches AS (
    SELECT run_id, epoch, threshold_pct, avg(all_right::INTEGER) AS exact_match_accuracy, avg(found) AS mean_labels
    FROM per_example
    GROUP BY ALL
)
SELECT
    run_id, epoch, threshold_pct,
    avg(label_precision) AS macro_precision,
    avg(label_recall) AS macro_recall,
    avg(label_f1) AS macro_f1,
    exact_match_accuracy, mean_labels
FROM per_label
JOIN matches USING (run_id, epoch, threshold_pct)
GROUP BY ALL
