WITH complete_groups AS (
    SELECT workbook_id, row_no, t.label AS heading, bool_or(is_ticked) AS any_ticked
    FROM workbook_cells
    JOIN tick_list t USING (heading)
    GROUP BY workbook_id, row_no, t.label
    HAVING count(*) = (SELECT count(*) FROM tick_list WHERE label = t.label)
), recorded AS (
    SELECT workbook_id, row_no, list(label_no) AS label_nos
    FROM workbook_cells
    FULL JOIN complete_groups USING (workbook_id, row_no, heading)
    JOIN label_list ON label = heading
    WHERE coalesce(any_ticked, is_filled)
    GROUP BY ALL
)
SELECT
    workbook_id, row_no, cell AS description,
    [list_contains(coalesce(label_nos, []), label_no)::INTEGER FOR label_no IN range(1, 19)] AS truth
FROM workbook_cells
LEFT JOIN recorded USING (workbook_id, row_no)
WHERE heading = 'Description' AND cell NOT IN (FROM missing_markers)
