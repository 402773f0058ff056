-- Each entry's ticks as 0 or 1, and the three lists of ticked headings.
SELECT
    entry_id,
    bool_or(is_ticked AND field = 'private_5g')::INTEGER AS private_5g,
    bool_or(is_ticked AND field = 'private_lte')::INTEGER AS private_lte,
    bool_or(is_ticked AND field = 'cbrs')::INTEGER AS cbrs,
    bool_or(is_ticked AND field = 'multefire')::INTEGER AS multefire,
    bool_or(is_ticked AND field = 'network_slicing')::INTEGER AS network_slicing,
    bool_or(is_ticked AND field = 'fwa')::INTEGER AS fwa,
    bool_or(is_ticked AND field = 'iot')::INTEGER AS iot,
    bool_or(is_ticked AND field = 'enterprise_workforce')::INTEGER AS enterprise_workforce,
    bool_or(is_ticked AND field = 'edge_computing')::INTEGER AS edge_computing,
    bool_or(is_ticked AND field = 'slice_tech')::INTEGER AS slice_tech,
    bool_or(is_ticked AND field = 'ai')::INTEGER AS ai,
    bool_or(is_ticked AND field = 'other_tech')::INTEGER AS other_tech,
    coalesce(string_agg(heading, ', ' ORDER BY tick_no) FILTER (is_ticked AND label = 'Technology'), '')
        AS technology,
    coalesce(string_agg(heading, ', ' ORDER BY tick_no) FILTER (is_ticked AND label = 'Use cases'), '')
        AS use_cases,
    coalesce(string_agg(heading, ', ' ORDER BY tick_no) FILTER (is_ticked AND label = 'Additional technologies'), '')
        AS additional_technologies
FROM tracker_cells
JOIN tick_list USING (field)
GROUP BY entry_id
