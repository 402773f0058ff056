SELECT a.article_id, coalesce(string_agg(DISTINCT category, ', ' ORDER BY category), 'None') AS tech_mentions
FROM distinct_articles a
LEFT JOIN matching_rules m ON m.article_id = a.article_id AND kind = 'tech'
GROUP BY a.article_id
