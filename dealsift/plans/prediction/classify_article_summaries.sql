SELECT
    article_id, topic_category, tech_mentions,
    count(*) FILTER (confidence > 0.5)::INTEGER AS total_predicted_labels,
    coalesce(string_agg(label, '; ' ORDER BY label_no) FILTER (confidence > 0.5), 'None') AS predicted_labels_summary,
    max(confidence) AS max_confidence
FROM summary_logits
JOIN triage_results USING (article_id)
WHERE age = 1
GROUP BY article_id, topic_category, tech_mentions
