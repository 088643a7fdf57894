-- The cosine of every two users who share an item, over the cells that the enclosing statement calls train.
WITH unit AS (SELECT user_id, item_id, rating / sqrt(sum(rating ** 2) OVER (PARTITION BY user_id)) AS weight FROM train)
SELECT a.user_id, b.user_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
FROM unit AS a JOIN unit AS b USING (item_id)
GROUP BY ALL
