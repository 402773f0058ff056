-- One row per saved model, token and label.
SELECT model_id, token, generate_subscripts(weights, 1) AS label_no, unnest(weights) AS weight FROM model_weights
