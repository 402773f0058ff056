WITH ticked AS (
    SELECT entry_id, heading FROM tracker_cells JOIN tick_list USING (field) WHERE is_ticked AND label = 'Technology'
), organizations AS (
    SELECT entry_id, spelling FROM tracker_cells WHERE field = 'organization' AND is_filled
)
SELECT
    date_trunc('quarter', make_timestamp(epoch_us(entered_at)))::DATE AS quarter_start,
    coalesce(heading, 'None') AS technology,
    count(*) AS entry_count,
    count(DISTINCT spelling) AS organization_count
FROM tracker
LEFT JOIN ticked USING (entry_id)
LEFT JOIN organizations USING (entry_id)
GROUP BY ALL
