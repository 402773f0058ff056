SELECT r.* FROM articles JOIN triage_results r USING (article_id)
