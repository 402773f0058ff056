WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY topic_category) AS topic_total FROM triage_results WHERE relevant = 'Y'
)
SELECT
    topic_category,
    coalesce(category, 'None') AS technology,
    count(DISTINCT taken.article_id) AS article_count,
    article_count / any_value(topic_total) AS topic_share
FROM taken
LEFT JOIN matching_rules m ON m.article_id = taken.article_id AND kind = 'tech'
GROUP BY 1, 2
