SELECT
    a.article_id,
    first(c.call_id ORDER BY called_at, c.call_id) AS call_id,
    min(epoch_us(called_at) - epoch_us(received_at)) // 1000000 AS wait_seconds,
    count(c.call_id) = 0 AS overdue
FROM distinct_articles a
LEFT JOIN model_replies c
    ON c.article_id = a.article_id AND stage = 'evaluation' AND error_text IS NULL
    AND epoch_us(called_at) - epoch_us(received_at) BETWEEN 0 AND 86400000000
WHERE NOT too_short
GROUP BY a.article_id
