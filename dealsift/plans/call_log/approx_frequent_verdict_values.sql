SELECT
    verdict_field, wording,
    count(*) AS count_estimate,
    sum(count(*)) OVER (PARTITION BY verdict_field)::BIGINT AS total
FROM (
    SELECT 'news_category' AS verdict_field, news_category AS wording FROM parse_verdicts WHERE relevant = 'Y'
    UNION ALL
    SELECT 'reason', reason FROM parse_verdicts WHERE relevant = 'N'
)
GROUP BY verdict_field, wording
QUALIFY 100 * count_estimate >= total
