WITH candidates AS (
    SELECT article_id, url, summary
    FROM distinct_articles
    JOIN triage_results USING (article_id)
    WHERE relevant = 'Y' AND url IS NOT NULL
        AND summary NOT IN (FROM missing_markers) AND regexp_matches(summary, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at DESC, article_id DESC) = 1
), matched AS (
    SELECT *, CASE
        WHEN entry_id IS NULL THEN 'inserted'
        WHEN url IS NULL THEN 'kept'
        WHEN description NOT IN (FROM missing_markers) AND regexp_matches(description, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
            THEN 'kept'
        ELSE 'filled'
    END AS action
    FROM tracker
    FULL JOIN candidates ON url = source_url
)
SELECT
    entry_id,
    if(action = 'kept', NULL, article_id) AS article_id,
    coalesce(source_url, url) AS source_url,
    if(action = 'kept', description, summary) AS description,
    action
FROM matched
