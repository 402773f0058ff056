-- Each article's result twice: by its earliest and by its latest calls.
WITH cases AS (
    SELECT
        a.choice, a.article_id, e.relevant, e.topic_category, e.news_category, e.reason, s.reply_text, t.tech_mentions,
        'Error: ' || CASE
            WHEN e.call_id IS NULL THEN 'no reply'
            WHEN e.error_text IS NOT NULL THEN e.error_text
            WHEN e.relevant = 'Y' AND s.call_id IS NULL THEN 'no reply'
            WHEN e.relevant = 'Y' THEN s.error_text
        END AS failure,
        a.too_short
    FROM (SELECT article_id, too_short, unnest(['earliest', 'latest']) AS choice FROM distinct_articles) a
    JOIN tag_technologies t ON t.article_id = a.article_id
    LEFT JOIN chosen_calls e ON e.article_id = a.article_id AND e.choice = a.choice AND e.stage = 'evaluation'
    LEFT JOIN chosen_calls s ON s.article_id = a.article_id AND s.choice = a.choice AND s.stage = 'summary'
), decided AS (
    SELECT choice, article_id, CASE
        WHEN too_short
            THEN ['N', 'N/A', 'N/A', 'Content too short or empty', 'Error: Content too short or empty', 'N/A']
        WHEN failure IS NOT NULL THEN ['Error', 'Error', 'Error', failure, failure, 'Error']
        WHEN relevant = 'Y' THEN ['Y', topic_category, news_category, reason, coalesce(reply_text, ''), tech_mentions]
        ELSE ['N', 'N/A', 'N/A', reason, 'Not relevant for summarization', 'N/A']
    END AS outcome
    FROM cases
)
SELECT
    choice, article_id, outcome[1] AS relevant, outcome[2] AS topic_category, outcome[3] AS news_category,
    outcome[4] AS reason, outcome[5] AS summary, outcome[6] AS tech_mentions
FROM decided
