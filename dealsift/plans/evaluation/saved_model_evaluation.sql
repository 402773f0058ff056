WITH decided AS (
    SELECT model_id, entry_id, label, is_true, logit > 0 AS predicted
    FROM example_logits
    JOIN example_labels USING (entry_id, label)
), per_label AS (
    SELECT
        model_id,
        count(*) FILTER (predicted AND is_true) AS tp,
        count(*) FILTER (predicted AND NOT is_true) AS fp,
        count(*) FILTER (NOT predicted AND is_true) AS fn,
        count(*) FILTER (NOT predicted AND NOT is_true) AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS label_precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS label_recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS label_f1
    FROM decided
    GROUP BY model_id, label
), matches AS (
    SELECT model_id, count(*) AS example_count, avg(all_right::INTEGER) AS exact_match_accuracy
    FROM (SELECT model_id, entry_id, bool_and(predicted = is_true) AS all_right FROM decided GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    model_id, example_count,
    avg(label_precision) AS macro_precision,
    avg(label_recall) AS macro_recall,
    avg(label_f1) AS macro_f1,
    exact_match_accuracy,
    row_number() OVER (ORDER BY round(avg(label_f1), 9) DESC, model_id) = 1 AS is_best
FROM per_label
JOIN matches USING (model_id)
GROUP BY model_id, example_count, exact_match_accuracy
