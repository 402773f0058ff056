SELECT
    d.workbook_id, d.row_no, column_no::INTEGER AS column_no,
    h.cells[column_no] AS heading, d.cells[column_no] AS cell
FROM (SELECT *, unnest(range(4, 50)) AS column_no FROM sheet_rows WHERE sheet_name = 'Data' AND row_no > 5) d
JOIN sheet_rows h ON h.workbook_id = d.workbook_id AND h.sheet_name = 'Data' AND h.row_no = 5
WHERE d.cells[column_no] NOT IN (FROM missing_markers)
