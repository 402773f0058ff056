SELECT
    coalesce(relevant, 'Error') AS relevant,
    coalesce(topic_category, 'Error') AS topic_category,
    count(*) AS article_count
FROM chosen_calls
WHERE choice = 'latest' AND stage = 'evaluation'
GROUP BY ALL
