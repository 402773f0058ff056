SELECT
    desk, label,
    count(*) AS total_descriptions,
    count(*) FILTER (predicted = 1) AS predicted_count,
    avg(confidence) AS avg_confidence,
    max(confidence) AS max_confidence,
    min(confidence) AS min_confidence
FROM label_scores
JOIN new_descriptions USING (row_id)
GROUP BY ALL
