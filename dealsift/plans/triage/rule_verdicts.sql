WITH steps AS (
    SELECT
        article_id,
        arg_min(category, rule_id) FILTER (kind = 'topic') AS topic,
        arg_min(category, rule_id) FILTER (kind = 'news') AS news,
        arg_min(category, rule_id) FILTER (kind = 'exclude') AS ground,
        CASE WHEN too_short THEN 0 WHEN topic IS NULL THEN 1 WHEN news IS NULL THEN 2 WHEN ground IS NOT NULL THEN 3 END
            AS failed_step
    FROM distinct_articles
    LEFT JOIN matching_rules USING (article_id)
    GROUP BY article_id, too_short
)
SELECT
    article_id,
    if(failed_step IS NULL, 'Y', 'N') AS relevant,
    if(failed_step IS NULL, topic, 'N/A') AS topic_category,
    if(failed_step IS NULL, news, 'N/A') AS news_category,
    failed_step,
    if(failed_step = 3, ground, NULL) AS exclusion
FROM steps
