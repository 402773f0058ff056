SELECT
    row_id,
    description[:100] || if(length(description) > 100, '...', '') AS preview,
    predicted_labels_summary,
    round_even(max_confidence, 3) AS max_confidence
FROM row_summaries
JOIN new_descriptions USING (row_id)
ORDER BY row_id
LIMIT 3
