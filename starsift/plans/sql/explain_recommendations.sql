WITH unit AS (
    SELECT *, rating / sqrt(sum(rating ** 2) OVER (PARTITION BY user_id)) AS weight FROM ${train_cells}
), links AS (
    SELECT a.item_id AS because_item_id, b.item_id, sum(a.weight * b.rating) AS strength
    FROM unit AS a JOIN unit AS b USING (user_id)
    GROUP BY ALL
)
SELECT user_id, rank, item_id, score, because_item_id, weight * strength / score AS share
FROM ${recommend_top_five}
JOIN (SELECT user_id, item_id AS because_item_id, weight FROM unit) USING (user_id)
JOIN links USING (because_item_id, item_id)
QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(weight * strength, 6) DESC, because_item_id) = 1
