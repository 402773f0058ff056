WITH books AS (
    SELECT
        workbook_id,
        bool_or(sheet_name = 'Data' AND row_no = 5) AS has_header,
        count(*) FILTER (sheet_name = 'Data' AND row_no > 5) AS data_rows,
        coalesce(any_value(cells[4:49]) FILTER (sheet_name = 'Data' AND row_no = 5), []) AS headings
    FROM sheet_rows
    GROUP BY workbook_id
)
SELECT
    workbook_id, has_header, data_rows,
    list_contains(headings, 'Description') AS has_description,
    ARRAY(SELECT heading FROM tick_list WHERE NOT list_contains(headings, heading) ORDER BY tick_no) AS absent_ticks,
    ARRAY(
        SELECT label FROM label_list WHERE field IS NOT NULL AND NOT list_contains(headings, label) ORDER BY label_no
    ) AS absent_labels
FROM books
