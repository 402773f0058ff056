-- The articles that get an extractive summary.
SELECT article_id FROM latest_verdicts WHERE relevant = 'Y'
