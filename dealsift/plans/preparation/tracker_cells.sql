-- One row per tracker entry and typed cell or tick box.
SELECT
    entry_id, field, cell,
    coalesce(cell NOT IN (FROM missing_markers) AND regexp_matches(cell, '[^\t-\r\x1c-\x1f\x85\p{Z}]'), false)
        AS is_filled,
    coalesce(cell IN ('1', '1.0', 'TRUE'), false) AS is_ticked,
    lower(regexp_replace(cell, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS spelling
FROM (SELECT * EXCLUDE (source_url, entered_at) FROM tracker)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (entry_id))))
