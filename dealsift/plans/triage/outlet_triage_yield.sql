SELECT
    outlet,
    count(*) AS article_count,
    count(*) FILTER (too_short) AS short_count,
    count(*) FILTER (relevant = 'Error') AS error_count,
    count(*) FILTER (relevant = 'N' AND NOT too_short) AS rejected_count,
    count(*) FILTER (relevant = 'Y') AS relevant_count,
    relevant_count / nullif(relevant_count + rejected_count, 0) AS relevant_share
FROM distinct_articles
JOIN triage_results USING (article_id)
GROUP BY outlet
