SELECT
    row_id,
    description AS text,
    map_from_entries(list((label, (confidence > 0.7)::INTEGER) ORDER BY label_no)) AS predictions,
    map_from_entries(list((label, confidence) ORDER BY label_no)) AS confidence_scores
FROM label_scores
JOIN new_descriptions USING (row_id)
GROUP BY ALL
