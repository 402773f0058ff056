SELECT
    file_id, record_no,
    count(*) FILTER (confidence > 0.5)::INTEGER AS total_predicted_labels,
    max(confidence) AS max_confidence,
    avg(confidence) AS avg_confidence,
    coalesce(string_agg(label, '; ' ORDER BY label_no) FILTER (confidence > 0.5), 'None') AS predicted_labels_summary
FROM upload_logits
WHERE age = 1
GROUP BY file_id, record_no
