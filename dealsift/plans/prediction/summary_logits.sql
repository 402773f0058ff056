-- The summaries of relevant articles, scored by every saved model.
WITH texts AS (
    SELECT article_id, regexp_extract_all(lower(summary), '[\p{L}\p{N}]+')[:512] AS tokens
    FROM triage_results
    WHERE relevant = 'Y'
        AND summary NOT IN (FROM missing_markers) AND regexp_matches(summary, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
), sums AS (
    SELECT article_id, model_id, label_no, sum(weight) AS total
    FROM (SELECT article_id, unnest(tokens) AS token FROM texts)
    JOIN label_weights USING (token)
    GROUP BY ALL
)
SELECT
    article_id, model_id, age, label_no::INTEGER AS label_no, label,
    bias + coalesce(total, 0) AS logit,
    1 / (1 + exp(least(-logit, 709))) AS confidence
FROM (SELECT article_id, unnest(range(1, 19)) AS label_no FROM texts)
JOIN model_labels USING (label_no)
LEFT JOIN sums USING (article_id, model_id, label_no)
