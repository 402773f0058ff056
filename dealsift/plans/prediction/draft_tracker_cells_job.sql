WITH cells AS (
    SELECT label, regexp_replace(cell, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS cell
    FROM (
        SELECT
            unnest(['Organization', 'Country', 'Telecoms operator', 'Alternative service provider', 'Vendor']) AS label,
            unnest([organization, country, telecoms_operator, alt_service_provider, vendor]) AS cell
        FROM tracker
    )
), spellings AS (
    SELECT
        label, cell,
        array_to_string(regexp_extract_all(lower(cell), '[\p{L}\p{N}]+'), ' ') AS name,
        count(*) AS entries
    FROM cells
    WHERE cell NOT IN (FROM missing_markers) AND regexp_matches(cell, '\p{L}')
    GROUP BY ALL
), names AS (
    SELECT label, name, sum(entries)::BIGINT AS entry_count, first(cell ORDER BY entries DESC, cell) AS cell
    FROM spellings
    GROUP BY ALL
), asked AS (
    SELECT
        row_id, label,
        ' ' || array_to_string(regexp_extract_all(lower(description), '[\p{L}\p{N}]+'), ' ') || ' ' AS words
    FROM label_scores
    JOIN new_descriptions USING (row_id)
    WHERE predicted = 1
        AND label IN ('Organization', 'Country', 'Telecoms operator', 'Alternative service provider', 'Vendor')
)
SELECT
    row_id,
    asked.label,
    first(cell ORDER BY strpos(words, ' ' || name || ' '), length(name) DESC) AS proposed_cell,
    coalesce(first(names.entry_count ORDER BY strpos(words, ' ' || name || ' '), length(name) DESC), 0) AS entry_count,
    count(name)::INTEGER AS candidate_count
FROM asked
LEFT JOIN names ON names.label = asked.label AND contains(words, ' ' || name || ' ')
GROUP BY row_id, asked.label
