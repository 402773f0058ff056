SELECT
    label,
    count(*) FILTER (predicted = 1) AS predicted_count,
    count(*) AS total_descriptions,
    round_even(10000 * predicted_count / total_descriptions, 0) / 100 AS prediction_rate_pct,
    round_even(avg(confidence), 4) AS avg_confidence,
    round_even(max(confidence), 4) AS max_confidence,
    round_even(min(confidence), 4) AS min_confidence
FROM label_scores
GROUP BY label
