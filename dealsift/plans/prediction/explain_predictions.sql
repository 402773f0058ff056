WITH uses AS (
    SELECT row_id, token, count(*)::INTEGER AS occurrences
    FROM (
        SELECT row_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')[:512]) AS token
        FROM new_descriptions
    )
    GROUP BY ALL
)
SELECT
    row_id,
    label,
    row_number() OVER (PARTITION BY row_id, label ORDER BY occurrences * weight DESC, token)::INTEGER AS token_rank,
    token,
    occurrences,
    occurrences * weight AS contribution,
    logit - occurrences * weight <= 0 AS is_decisive
FROM description_logits
JOIN uses USING (row_id)
JOIN label_weights USING (model_id, label_no, token)
WHERE age = 1 AND logit > 0 AND weight > 0
QUALIFY token_rank <= 3
