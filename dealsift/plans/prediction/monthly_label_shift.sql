SELECT
    date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS month_start,
    label,
    count(*) AS scored,
    avg(predicted) AS predicted_rate,
    any_value(positives / nullif(total, 0)) AS training_rate,
    predicted_rate - training_rate AS rate_shift
FROM label_scores
JOIN new_descriptions USING (row_id)
JOIN label_distribution USING (label)
GROUP BY 1, 2
