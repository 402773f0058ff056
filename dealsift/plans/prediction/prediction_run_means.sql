SELECT
    count(total_predicted_labels) AS processed,
    count(*) - processed AS removed,
    round_even(10 * sum(total_predicted_labels) / processed, 0) / 10 AS mean_labels,
    round_even(avg(avg_confidence), 3) AS mean_confidence
FROM new_descriptions
LEFT JOIN row_summaries USING (row_id)
