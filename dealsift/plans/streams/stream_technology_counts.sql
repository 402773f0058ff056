SELECT
    date_trunc('week', story_time)::DATE AS week_start,
    category AS technology,
    count(DISTINCT article_id) AS article_count
FROM distinct_articles
JOIN matching_rules USING (article_id)
WHERE kind = 'tech'
GROUP BY ALL
