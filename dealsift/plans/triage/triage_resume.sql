SELECT article_id, if(received_at < TIMESTAMPTZ '2024-09-01 00:00:00+00', 1, 2) AS run_no, r.* EXCLUDE (article_id)
FROM distinct_articles
JOIN triage_results r USING (article_id)
