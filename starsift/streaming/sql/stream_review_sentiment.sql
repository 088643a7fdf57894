SELECT item_id, count(*) AS n_reviews, sum(prediction)::BIGINT AS n_positive, avg(prediction) AS positive_rate,
       last(review_id ORDER BY loaded_at, review_id) AS last_review_id
FROM ${live_predictions}
GROUP BY item_id
