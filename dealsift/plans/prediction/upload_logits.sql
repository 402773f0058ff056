-- The uploaded records with a description, scored by every saved model.
WITH texts AS (
    SELECT file_id, record_no, regexp_extract_all(lower(description), '[\p{L}\p{N}]+')[:512] AS tokens
    FROM read_upload_files
    WHERE description NOT IN (FROM missing_markers) AND regexp_matches(description, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
), sums AS (
    SELECT file_id, record_no, model_id, label_no, sum(weight) AS total
    FROM (SELECT file_id, record_no, unnest(tokens) AS token FROM texts)
    JOIN label_weights USING (token)
    GROUP BY ALL
)
SELECT
    file_id, record_no, model_id, age, label_no::INTEGER AS label_no, label,
    bias + coalesce(total, 0) AS logit,
    1 / (1 + exp(least(-logit, 709))) AS confidence
FROM (SELECT file_id, record_no, unnest(range(1, 19)) AS label_no FROM texts)
JOIN model_labels USING (label_no)
LEFT JOIN sums USING (file_id, record_no, model_id, label_no)
