SELECT
    workbook_id, row_no,
    max(cell) FILTER (heading = 'Description' AND cell NOT IN (FROM missing_markers)) AS description,
    list(is_ticked::INTEGER ORDER BY tick_no) FILTER (tick_no IS NOT NULL) AS ticks,
    coalesce(string_agg(heading, ', ' ORDER BY tick_no) FILTER (is_ticked AND label = 'Technology'), '')
        AS technology,
    coalesce(string_agg(heading, ', ' ORDER BY tick_no) FILTER (is_ticked AND label = 'Use cases'), '')
        AS use_cases,
    coalesce(string_agg(heading, ', ' ORDER BY tick_no) FILTER (is_ticked AND label = 'Additional technologies'), '')
        AS additional_technologies
FROM workbook_cells
LEFT JOIN tick_list USING (heading)
GROUP BY workbook_id, row_no
HAVING count(tick_no) = 12
