-- Each article once, with its story time in UTC.
SELECT DISTINCT
    *,
    coalesce(length(article_text) < 10, true) AS too_short,
    make_timestamp(epoch_us(coalesce(published_at, received_at))) AS story_time
FROM articles
