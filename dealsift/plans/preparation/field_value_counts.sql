-- Per typed label, the exact numbers of filled cells and of different values among them.
SELECT label, [count(*) FILTER (is_filled), count(DISTINCT spelling) FILTER (is_filled)] AS counts
FROM tracker_cells
JOIN label_list USING (field)
GROUP BY label
