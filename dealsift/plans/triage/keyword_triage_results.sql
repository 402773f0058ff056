-- The results of offline triage without its free wording: no reason, and a null summary for relevant articles.
SELECT
    article_id, relevant, topic_category, news_category,
    CASE
        WHEN failed_step = 0 THEN 'Error: Content too short or empty'
        WHEN failed_step > 0 THEN 'Not relevant for summarization'
    END AS summary,
    if(relevant = 'Y', tech_mentions, 'N/A') AS tech_mentions
FROM rule_verdicts
JOIN tag_technologies USING (article_id)
