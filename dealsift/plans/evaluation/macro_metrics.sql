WITH matches AS (
    SELECT run_id, epoch, count(*) AS example_count, avg(all_right::INTEGER) AS exact_match_accuracy
    FROM (
        SELECT run_id, epoch, entry_id, bool_and((logit > 0) = is_true) AS all_right FROM validation_cells GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    run_id, epoch, example_count,
    avg(label_precision) AS macro_precision,
    avg(label_recall) AS macro_recall,
    avg(label_f1) AS macro_f1,
    exact_match_accuracy
FROM label_metrics
JOIN matches USING (run_id, epoch)
GROUP BY ALL
