SELECT
    label,
    count(*) FILTER (newer.logit > 0 AND older.logit > 0) AS both_count,
    count(*) FILTER (newer.logit > 0 AND older.logit <= 0) AS gained,
    count(*) FILTER (newer.logit <= 0 AND older.logit > 0) AS lost,
    count(*) FILTER (newer.logit <= 0 AND older.logit <= 0) AS neither_count,
    avg(abs(newer.confidence - older.confidence)) AS mean_abs_change
FROM description_logits newer
JOIN description_logits older USING (row_id, label)
WHERE newer.age = 1 AND older.age = 2
GROUP BY label
