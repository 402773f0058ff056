SELECT
    label_no, label,
    count(*) FILTER (is_true) AS positives,
    count(entry_id) AS total,
    round_even(1000 * positives / nullif(total, 0), 0) / 10 AS positive_pct
FROM label_list
LEFT JOIN example_labels USING (label_no, label)
GROUP BY label_no, label
