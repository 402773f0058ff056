WITH pairs(tick_column, category) AS (
    VALUES ('iot', 'IoT'), ('edge_computing', 'edge computing'), ('network_slicing', 'network slicing'), ('ai', 'AI/ML')
), entries AS (
    SELECT
        p.tick_column, c.is_ticked,
        EXISTS (
            FROM fenced_keywords r
            WHERE r.kind = 'tech' AND r.category = p.category AND contains(
                '<' || regexp_replace(lower(t.description), '[^\p{L}\p{N}_]', '>\0<', 'g') || '>', r.fenced)
        ) AS is_mentioned
    FROM tracker t
    JOIN tracker_cells c USING (entry_id)
    JOIN pairs p ON p.tick_column = c.field
    WHERE description NOT IN (FROM missing_markers) AND regexp_matches(description, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
)
SELECT
    tick_column, category,
    count(*) FILTER (is_ticked AND is_mentioned) AS both_count,
    count(*) FILTER (is_ticked AND NOT is_mentioned) AS tick_only,
    count(*) FILTER (NOT is_ticked AND is_mentioned) AS mention_only,
    count(*) FILTER (NOT is_ticked AND NOT is_mentioned) AS neither_count
FROM pairs
LEFT JOIN entries USING (tick_column)
GROUP BY ALL
