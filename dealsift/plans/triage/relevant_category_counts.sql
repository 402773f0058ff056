SELECT breakdown, category, count(*) AS article_count
FROM triage_articles_job
UNPIVOT (category FOR breakdown IN (topic_category, news_category, tech_mentions))
WHERE relevant = 'Y'
GROUP BY ALL
