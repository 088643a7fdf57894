SELECT label, prediction, count(review_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, prediction)
LEFT JOIN ${live_predictions} USING (label, prediction)
GROUP BY ALL
