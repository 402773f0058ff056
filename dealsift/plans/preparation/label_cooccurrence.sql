SELECT
    a.label AS label_a, b.label AS label_b,
    count(*) FILTER (x.is_true AND y.is_true) AS both_count,
    count(*) FILTER (x.is_true OR y.is_true) AS either_count,
    coalesce(both_count / nullif(either_count, 0), 0) AS overlap
FROM label_list a
JOIN label_list b ON a.label_no < b.label_no
LEFT JOIN example_labels x ON x.label = a.label
LEFT JOIN example_labels y ON y.label = b.label AND y.entry_id = x.entry_id
GROUP BY 1, 2
