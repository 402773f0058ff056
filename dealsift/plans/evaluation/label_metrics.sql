SELECT
    run_id, epoch, label,
    count(*) FILTER (logit > 0 AND is_true) AS tp,
    count(*) FILTER (logit > 0 AND NOT is_true) AS fp,
    count(*) FILTER (NOT logit > 0 AND is_true) AS fn,
    count(*) FILTER (NOT logit > 0 AND NOT is_true) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS label_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS label_recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS label_f1
FROM validation_cells
GROUP BY run_id, epoch, label
