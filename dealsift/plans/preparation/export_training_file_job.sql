SELECT
    entry_id,
    if(description IN (FROM missing_markers), NULL, description) AS description,
    if(world_region IN (FROM missing_markers), NULL, world_region) AS world_region,
    p.* EXCLUDE (entry_id) REPLACE (
        nullif(technology, '') AS technology,
        nullif(use_cases, '') AS use_cases,
        nullif(additional_technologies, '') AS additional_technologies)
FROM tracker
JOIN prepared_ticks p USING (entry_id)
