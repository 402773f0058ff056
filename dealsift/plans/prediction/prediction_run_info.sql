WITH model AS (
    SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1
), processed AS (
    SELECT count(*)::VARCHAR
    FROM new_descriptions
    WHERE description NOT IN (FROM missing_markers) AND regexp_matches(description, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
)
SELECT *
FROM (VALUES
    (1, 'Model Information', ''),
    (2, 'Model Name', (SELECT model_name FROM model)),
    (3, 'Model Path', (SELECT model_path FROM model)),
    (4, 'Number of Labels', '18'),
    (5, '', ''),
    (6, 'Prediction Settings', ''),
    (7, 'Confidence Threshold', '0.5'),
    (8, 'Number of Descriptions Processed', (FROM processed)),
    (10, '', ''),
    (11, 'Labels Used', '')
) AS lines(line_no, parameter, setting)
UNION ALL
SELECT 11 + label_no::INTEGER, 'Label ' || label_no, label FROM model_labels WHERE age = 1
