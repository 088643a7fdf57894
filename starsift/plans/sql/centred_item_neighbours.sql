WITH cells AS (
    SELECT *, sqrt(sum(centred ** 2) OVER (PARTITION BY item_id)) AS length
    FROM (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS centred FROM ${train_cells})
    QUALIFY length >= 1e-9
), pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
           sum(a.centred * b.centred / (a.length * b.length)) AS similarity
    FROM cells AS a JOIN cells AS b USING (user_id)
    WHERE a.item_id <> b.item_id
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 6) DESC, other_item_id)::INT AS rank,
       other_item_id, similarity, n_common
FROM pairs
WHERE round(similarity, 6) > 0
QUALIFY rank <= 20
