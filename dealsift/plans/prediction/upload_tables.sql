-- Each upload with its status and its records as lists of values.
WITH texts AS (
    SELECT file_id, file_name, regexp_replace(coalesce(body, ''), '^\x{FEFF}', '') AS text FROM upload_files
), cut AS (
    SELECT
        *,
        regexp_full_match(text || ',', '(?:(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?[,\r\n])*') AS quotes_close,
        [
            [
                if(raw[1] = '"',
                    replace(regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', 1), '""', '"')
                        || regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', 2),
                    raw)
                FOR raw IN regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?),', 1)
            ]
            FOR line IN regexp_extract_all(
                text || chr(10),
                '((?:(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?,)*(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?)[\r\n]',
                1)
            IF line != ''
        ] AS records
    FROM texts
)
SELECT file_id, records, CASE
    WHEN NOT regexp_matches(file_name, '\.(csv|xlsx|xls)$') THEN 'unsupported'
    WHEN NOT regexp_matches(text, '[^\r\n]') THEN 'empty'
    WHEN NOT quotes_close OR list_max([len(record) FOR record IN records]) > len(records[1]) THEN 'malformed'
    WHEN NOT list_contains(records[1], 'Description') THEN 'no_description'
    ELSE 'ok'
END AS status
FROM cut
