SELECT
    k.relevant AS rule_relevant, k.topic_category AS rule_topic,
    m.relevant AS model_relevant, m.topic_category AS model_topic,
    count(*) AS article_count,
    count(*) / sum(count(*)) OVER () AS share
FROM distinct_articles
JOIN rule_verdicts k USING (article_id)
JOIN triage_results m USING (article_id)
WHERE NOT too_short
GROUP BY 1, 2, 3, 4
