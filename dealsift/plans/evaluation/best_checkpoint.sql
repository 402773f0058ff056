SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY is_best DESC, epoch DESC) <= 2 AS is_kept
FROM (
    SELECT
        run_id, epoch, macro_f1,
        row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 9) DESC, epoch) = 1 AS is_best
    FROM macro_metrics
)
