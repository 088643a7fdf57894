-- Every user's eligible items in order, over the cells that the enclosing statement calls train.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
       item_id, score
FROM (
    SELECT cosines.user_id, item_id, sum(similarity * rating) AS score
    FROM ${user_cosines} AS cosines JOIN train ON train.user_id = neighbour_id
    GROUP BY ALL
) ANTI JOIN train USING (user_id, item_id)
