-- Per label, all confidences in rising order.
SELECT label, list(confidence ORDER BY confidence) AS confidences FROM label_scores GROUP BY label
