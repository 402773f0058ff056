-- Per usable upload, the number of descriptions processed, as its run information states it.
SELECT file_id, count(record_no)::VARCHAR AS setting
FROM validate_upload_files
LEFT JOIN predict_uploads_job USING (file_id)
WHERE status = 'ok'
GROUP BY file_id
