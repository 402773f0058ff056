SELECT
    outlet,
    len(lengths) AS article_count,
    list_sum(lengths)::BIGINT AS total_length,
    lengths[(50 * len(lengths) + 99) // 100] AS p50_length,
    lengths[(90 * len(lengths) + 99) // 100] AS p90_length,
    lengths[(99 * len(lengths) + 99) // 100] AS p99_length
FROM (
    SELECT outlet, list_sort(list(length(article_text)::INTEGER)) AS lengths
    FROM articles
    WHERE length(article_text) >= 10
    GROUP BY outlet
)
