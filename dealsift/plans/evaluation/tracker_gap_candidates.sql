SELECT
    label,
    row_number() OVER (PARTITION BY label ORDER BY logit DESC, entry_id)::INTEGER AS gap_rank,
    entry_id, confidence
FROM example_logits
JOIN example_labels USING (entry_id, label)
JOIN tracker USING (entry_id)
WHERE age = 1 AND logit > 0 AND NOT is_true AND regexp_matches(description, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
QUALIFY gap_rank <= 50
