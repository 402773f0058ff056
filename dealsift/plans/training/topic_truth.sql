-- What the topic model learns from.
SELECT article_id, nullif(topic_category, 'N/A') AS truth FROM latest_verdicts WHERE relevant = 'Y'
