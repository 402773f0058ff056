-- The earliest and the latest call per article and stage, with the verdict of a successful evaluation.
WITH chosen AS (
    SELECT 'earliest' AS choice, * FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY article_id, stage ORDER BY called_at, call_id) = 1
    UNION ALL
    SELECT 'latest', * FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY article_id, stage ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT * FROM chosen LEFT JOIN parse_verdicts USING (call_id, article_id)
