WITH replies AS (
    SELECT DISTINCT call_id, article_id, coalesce(reply_text, '') AS reply
    FROM model_replies
    WHERE stage = 'evaluation' AND error_text IS NULL
), lines AS (
    SELECT
        *,
        regexp_extract(reply, 'Relevance:[\t-\r\x1c-\x1f\x85\p{Z}]*([YN])', 1) = 'Y' AS says_yes,
        regexp_replace(regexp_extract(reply, 'Topic Category:[\t-\r\x1c-\x1f\x85\p{Z}]*([^\n]*)', 1),
            '[\t-\r\x1c-\x1f\x85\p{Z}]+$', '') AS topic,
        regexp_replace(regexp_extract(reply, 'News Category:[\t-\r\x1c-\x1f\x85\p{Z}]*([^\n]*)', 1),
            '[\t-\r\x1c-\x1f\x85\p{Z}]+$', '') AS news,
        regexp_replace(regexp_extract(reply, 'Reason:[\t-\r\x1c-\x1f\x85\p{Z}]*([^\n]*)', 1),
            '[\t-\r\x1c-\x1f\x85\p{Z}]+$', '') AS why
    FROM replies
)
SELECT
    call_id, article_id,
    if(says_yes, 'Y', 'N') AS relevant,
    CASE
        WHEN says_yes AND lower(topic) LIKE '%private network%' THEN 'LTE/5G private networks'
        WHEN says_yes AND lower(topic) LIKE '%fixed wireless%' THEN 'fixed wireless access'
        WHEN says_yes AND lower(topic) LIKE '%network slicing%' THEN 'network slicing'
        ELSE 'N/A'
    END AS topic_category,
    if(says_yes AND contains(reply, 'News Category:'), news, 'N/A') AS news_category,
    if(contains(reply, 'Reason:'), why, 'No reason provided') AS reason
FROM lines
