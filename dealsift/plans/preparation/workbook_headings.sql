-- The headings in D:AW of each workbook's header row, with the leftmost column that bears each.
SELECT workbook_id, cells[column_no] AS heading, min(column_no) AS column_no
FROM (SELECT *, unnest(range(4, 50)) AS column_no FROM sheet_rows WHERE sheet_name = 'Data' AND row_no = 5)
WHERE cells[column_no] IS NOT NULL
GROUP BY ALL
