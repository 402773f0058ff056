WITH calls AS (
    SELECT
        *,
        epoch_us(called_at) - lag(epoch_us(called_at)) OVER (PARTITION BY account, stage ORDER BY called_at, call_id)
            AS gap,
        count(error_text) OVER (PARTITION BY account, stage, error_text) AS same_error
    FROM (SELECT DISTINCT * FROM model_replies)
)
SELECT
    account, stage,
    count(*) AS call_count,
    count(error_text) AS failed_count,
    first(error_text ORDER BY same_error DESC, error_text) AS top_error,
    count(*) FILTER (gap < 1000000) AS hurried_count
FROM calls
GROUP BY ALL
