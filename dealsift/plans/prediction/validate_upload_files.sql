SELECT
    file_id, status,
    if(status IN ('ok', 'no_description'), records[1], NULL) AS headings,
    if(status IN ('ok', 'no_description'), len(records) - 1, NULL) AS record_count
FROM upload_tables
