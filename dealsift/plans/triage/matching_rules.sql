-- Every rule that matches an article.
SELECT a.article_id, r.rule_id, r.kind, r.category
FROM (
    SELECT article_id, '<' || regexp_replace(lower(article_text), '[^\p{L}\p{N}_]', '>\0<', 'g') || '>' AS fenced
    FROM distinct_articles
) a
JOIN fenced_keywords r ON contains(a.fenced, r.fenced)
