SELECT item_id, prediction, count(*) OVER (PARTITION BY item_id, prediction) AS n_reviews,
       review_id, probability, title, text
FROM ${live_predictions} SEMI JOIN ${build_user_recommender} USING (item_id)
WHERE sentiment IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id, prediction ORDER BY if(prediction = 1, -1, 1) * round(probability, 6), review_id
) = 1
