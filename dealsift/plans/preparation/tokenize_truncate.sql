SELECT entry_id, found[:512] AS tokens, len(found)::INTEGER AS token_count, len(found) > 512 AS truncated
FROM (
    SELECT entry_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS found
    FROM tracker
    WHERE description NOT IN (FROM missing_markers)
)
