-- What the tick model learns from.
SELECT entry_id, list(is_ticked::INTEGER ORDER BY tick_no) AS truth
FROM tracker_cells
JOIN tick_list USING (field)
SEMI JOIN presence_labels USING (entry_id)
GROUP BY entry_id
