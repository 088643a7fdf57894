WITH cells AS (SELECT *, sqrt(sum(rating ** 2) OVER (PARTITION BY item_id)) AS length FROM ${train_cells})
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
       sum(a.rating * b.rating / (a.length * b.length)) AS similarity
FROM cells AS a JOIN cells AS b USING (user_id)
GROUP BY ALL
