WITH findings AS (
    SELECT DISTINCT 'no_verdict' AS issue, call_id
    FROM parse_verdicts
    JOIN model_replies USING (call_id)
    WHERE NOT regexp_matches(coalesce(reply_text, ''), 'Relevance:[\t-\r\x1c-\x1f\x85\p{Z}]*[YN]')
    UNION ALL
    SELECT 'no_reason', call_id FROM parse_verdicts WHERE reason IN ('', 'No reason provided')
    UNION ALL
    SELECT 'unknown_topic', call_id FROM parse_verdicts WHERE relevant = 'Y' AND topic_category = 'N/A'
    UNION ALL
    SELECT 'unknown_news', call_id
    FROM parse_verdicts
    WHERE relevant = 'Y' AND news_category NOT IN (
        'Investment or merger/acquisition', 'Network rollout', 'Alliance/Sales partnership', 'Product/service launch',
        'Spectrum access', 'Test/Trials', 'R&D', 'Contract win', 'Certification or technology integration')
)
SELECT
    issue,
    count(call_id) AS call_count,
    count(call_id) / nullif((SELECT count(*) FROM parse_verdicts), 0) AS share,
    min(call_id) AS first_call_id
FROM (VALUES ('no_verdict'), ('no_reason'), ('unknown_topic'), ('unknown_news')) AS issues(issue)
LEFT JOIN findings USING (issue)
GROUP BY issue
