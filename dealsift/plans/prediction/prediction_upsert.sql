SELECT item_id, row_id, total_predicted_labels, predicted_labels_summary, max_confidence
FROM row_summaries
JOIN new_descriptions USING (row_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY submitted_at DESC NULLS LAST, row_id DESC) = 1
