WITH texts AS (
    SELECT 'tracker' AS source_table, entry_id AS id, description FROM tracker
    UNION ALL
    SELECT 'new_descriptions', row_id, description FROM new_descriptions
)
SELECT
    source_table,
    count(id) AS total,
    count(id) FILTER (description IS NULL) AS null_rows,
    count(marker) AS marker_rows,
    count(id) FILTER (regexp_full_match(description, '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS space_rows,
    total - null_rows - marker_rows - space_rows AS kept_for_prediction,
    total - null_rows - marker_rows AS kept_for_training
FROM (VALUES ('tracker'), ('new_descriptions')) AS sources(source_table)
LEFT JOIN texts USING (source_table)
LEFT JOIN missing_markers ON marker = description
GROUP BY source_table
