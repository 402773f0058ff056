WITH summaries AS (
    SELECT DISTINCT
        call_id, article_id,
        regexp_replace(coalesce(reply_text, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
            AS stripped
    FROM model_replies
    WHERE stage = 'summary' AND error_text IS NULL
)
SELECT
    call_id, article_id,
    len(regexp_extract_all(stripped, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INTEGER AS word_count,
    word_count = 0 AS is_empty,
    word_count > 100 AS too_long,
    contains(stripped, chr(10)) AS has_line_break,
    starts_with(lower(ltrim(stripped, '*')), 'summary:') AS has_label
FROM summaries
WHERE is_empty OR too_long OR has_line_break OR has_label
