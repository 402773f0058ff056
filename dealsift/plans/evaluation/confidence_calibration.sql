SELECT
    run_id, epoch, label,
    least(floor(10 * confidence), 9)::INTEGER AS bin_no,
    count(*) AS example_count,
    avg(confidence) AS mean_confidence,
    avg(is_true::INTEGER) AS positive_rate
FROM validation_cells
GROUP BY ALL
