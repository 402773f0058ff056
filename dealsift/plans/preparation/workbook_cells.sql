-- One row per data row of a workbook and heading of that workbook.
SELECT
    workbook_id, row_no, heading, cell,
    coalesce(cell NOT IN (FROM missing_markers) AND regexp_matches(cell, '[^\t-\r\x1c-\x1f\x85\p{Z}]'), false)
        AS is_filled,
    coalesce(cell IN ('1', '1.0', 'TRUE'), false) AS is_ticked
FROM (
    SELECT *, cells[column_no] AS cell
    FROM sheet_rows
    JOIN workbook_headings USING (workbook_id)
    WHERE sheet_name = 'Data' AND row_no > 5
)
