WITH train AS ${train_cells}, dense AS (
    SELECT user_id, item_id, coalesce(score, 0) AS score
    FROM (SELECT DISTINCT user_id FROM train)
    CROSS JOIN (SELECT DISTINCT item_id FROM train)
    LEFT JOIN ${user_based_ranking} USING (user_id, item_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
       item_id, score
FROM dense
QUALIFY rank <= 20
