-- One row per training example and label.
SELECT e.entry_id, l.label_no, l.label, bool_or(if(t.field IS NULL, c.is_filled, c.is_ticked)) AS is_true
FROM label_list l
LEFT JOIN tick_list t ON t.label = l.label
JOIN tracker_cells c ON c.field = coalesce(t.field, l.field)
JOIN tracker e ON e.entry_id = c.entry_id
WHERE e.description NOT IN (FROM missing_markers)
GROUP BY ALL
