-- Every user's eligible items in order.
WITH train AS ${train_cells}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
       item_id, score
FROM (
    SELECT user_id, other_item_id AS item_id, sum(similarity * rating) AS score
    FROM train JOIN ${item_similarity} USING (item_id)
    GROUP BY user_id, other_item_id
) ANTI JOIN train USING (user_id, item_id)
