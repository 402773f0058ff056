WITH monthly AS (
    SELECT
        date_trunc('month', story_time)::DATE AS month_start, topic_category,
        count(*) AS article_count, count(DISTINCT outlet) AS outlet_count
    FROM distinct_articles
    JOIN triage_results USING (article_id)
    WHERE relevant = 'Y'
    GROUP BY ALL
)
SELECT this.*, this.article_count - coalesce(earlier.article_count, 0) AS count_change
FROM monthly this
LEFT JOIN monthly earlier
    ON earlier.topic_category = this.topic_category AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
