WITH wanted AS (
    SELECT article_id, 'evaluation' AS stage FROM distinct_articles
    UNION ALL
    SELECT article_id, 'summary' FROM chosen_calls WHERE choice = 'latest' AND relevant = 'Y'
)
SELECT
    article_id, stage,
    replace(template_text, '{content}', article_text) AS prompt,
    length(prompt)::INTEGER AS prompt_length
FROM wanted
JOIN distinct_articles USING (article_id)
JOIN prompt_templates USING (stage)
WHERE NOT too_short
