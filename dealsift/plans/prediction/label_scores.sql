SELECT row_id, label_no, label, logit, confidence, (confidence > 0.5)::INTEGER AS predicted
FROM description_logits
WHERE age = 1
