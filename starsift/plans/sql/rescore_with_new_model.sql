SELECT item_id, count(*) AS n_reviews, avg(earlier) AS old_rate, avg(later) AS new_rate,
       count(*) FILTER (earlier < later) AS n_to_positive, count(*) FILTER (earlier > later) AS n_to_negative
FROM (
    SELECT review_id, item_id, arg_min(prediction, model_id) AS earlier, arg_max(prediction, model_id) AS later
    FROM ${model_predictions}
    WHERE sentiment IS NOT NULL AND model_id IN (SELECT model_id FROM saved_models ORDER BY model_id DESC LIMIT 2)
    GROUP BY ALL
)
GROUP BY item_id
