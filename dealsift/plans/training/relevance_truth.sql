-- What the relevance model learns from.
SELECT article_id, (relevant = 'Y')::INTEGER AS truth FROM latest_verdicts
