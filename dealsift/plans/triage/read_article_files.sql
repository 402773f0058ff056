SELECT
    unnest(['csv', 'parquet']) AS file_format,
    article_id,
    length(coalesce(article_text, ''))::INTEGER AS text_length,
    md5(coalesce(article_text, '')) AS text_md5,
    text_length < 10 AS too_short
FROM articles
