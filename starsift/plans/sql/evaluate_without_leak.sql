WITH train AS ${train_cells}, targets AS (
    SELECT * FROM ${test_cells} ANTI JOIN train USING (user_id, item_id)
), predictions AS (
    SELECT 'user' AS method, targets.*, sum(similarity * train.rating) / sum(similarity) AS prediction
    FROM targets
    JOIN train USING (item_id)
    JOIN ${user_cosines} AS cosines ON cosines.user_id = targets.user_id AND neighbour_id = train.user_id
    GROUP BY ALL
    UNION ALL
    SELECT 'item', targets.*, sum(similarity * train.rating) / sum(similarity)
    FROM targets
    JOIN train USING (user_id)
    JOIN ${item_similarity} AS cosines ON cosines.item_id = targets.item_id AND other_item_id = train.item_id
    GROUP BY ALL
    UNION ALL
    SELECT 'item_mean', targets.*, avg(train.rating) FROM targets JOIN train USING (item_id) GROUP BY ALL
)
SELECT method, count(prediction) AS n_cells, sqrt(avg((prediction - rating) ** 2)) AS rmse,
       avg(abs(prediction - rating)) AS mae
FROM (VALUES ('user'), ('item'), ('item_mean')) AS methods(method) LEFT JOIN predictions USING (method)
GROUP BY method
