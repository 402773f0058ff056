-- One row per usable recorded output and label.
SELECT
    run_id, epoch, entry_id, label, is_true,
    logits[label_no]::DOUBLE AS logit,
    1 / (1 + exp(least(-logit, 709))) AS confidence
FROM (SELECT DISTINCT * FROM eval_logits)
JOIN example_labels USING (entry_id)
WHERE len(logits) = 18 AND len([value FOR value IN logits IF isfinite(value)]) = 18
