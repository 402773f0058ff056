SELECT entry_id, description, list(is_true::INTEGER ORDER BY label_no) AS truth
FROM example_labels
JOIN tracker USING (entry_id)
GROUP BY ALL
