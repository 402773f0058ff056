-- Each usable article with the verdict of its latest evaluation; null if that failed or there is none.
SELECT article_id, relevant, topic_category
FROM distinct_articles
LEFT JOIN (FROM chosen_calls WHERE choice = 'latest' AND stage = 'evaluation') USING (article_id)
WHERE NOT too_short
