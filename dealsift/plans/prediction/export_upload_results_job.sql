WITH scores AS (
    SELECT
        file_id, record_no,
        flatten(list([label || '_predicted', label || '_confidence'] ORDER BY label_no)) AS label_headings,
        list((confidence > 0.5)::INTEGER ORDER BY label_no) AS predicted,
        list(confidence ORDER BY label_no) AS confidences
    FROM upload_logits
    WHERE age = 1
    GROUP BY ALL
), markers AS (
    SELECT list(marker) AS markers FROM missing_markers AS listed(marker)
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY record_no)::INTEGER AS result_no,
    records[1] || label_headings
        || ['total_predicted_labels', 'max_confidence', 'avg_confidence', 'predicted_labels_summary'] AS headings,
    [
        if(list_contains(markers, cell), NULL, cell) FOR cell IN list_resize(records[record_no + 1], len(records[1]))
    ] AS cells,
    predicted, confidences, total_predicted_labels, max_confidence, avg_confidence, predicted_labels_summary
FROM predict_uploads_job
JOIN scores USING (file_id, record_no)
JOIN upload_tables USING (file_id)
JOIN markers ON true
