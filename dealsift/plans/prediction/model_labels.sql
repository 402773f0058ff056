-- One row per saved model and label. Age 1 is the current model, age 2 the one before.
SELECT
    model_id, age,
    generate_subscripts(label_names, 1) AS label_no, unnest(label_names) AS label, unnest(biases) AS bias
FROM (SELECT *, row_number() OVER (ORDER BY model_id DESC) AS age FROM saved_models)
