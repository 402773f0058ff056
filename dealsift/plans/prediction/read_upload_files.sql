WITH numbered AS (
    SELECT file_id, records[1] AS headings, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM upload_tables
    WHERE status = 'ok'
), cells AS (
    SELECT file_id, record_no, heading, list_position(headings, heading) AS place, record[place] AS cell
    FROM (SELECT *, unnest(list_distinct(headings)) AS heading FROM numbered WHERE record_no > 0)
), cleaned AS (
    SELECT * REPLACE (if(cell IN (FROM missing_markers), NULL, cell) AS cell) FROM cells
)
SELECT
    file_id,
    record_no::INTEGER AS record_no,
    max(cell) FILTER (heading = 'Description') AS description,
    map_from_entries(list((heading, cell) ORDER BY place)) AS fields
FROM cleaned
GROUP BY ALL
