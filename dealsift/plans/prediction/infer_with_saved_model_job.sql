SELECT entry_id, label, round_even(confidence, 3) AS confidence
FROM example_logits
JOIN tracker USING (entry_id)
WHERE age = 1 AND logit > 0 AND regexp_matches(description, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
