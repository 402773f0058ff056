SELECT relevant, count(*) AS article_count FROM triage_articles_job GROUP BY relevant
