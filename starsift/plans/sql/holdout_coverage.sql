WITH train AS ${train_cells}, flagged AS (
    SELECT user_id, item_id, user_id IN (SELECT user_id FROM train) AS user_known,
           item_id IN (SELECT item_id FROM train) AS item_known, train.rating AS train_rating
    FROM ${test_cells} LEFT JOIN train USING (user_id, item_id)
)
SELECT user_known, item_known, count(item_id) AS n_cells, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, count(train_rating) AS n_also_in_train,
       count(item_id) / (SELECT greatest(count(*), 1) FROM flagged) AS share
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS classes(user_known, item_known)
LEFT JOIN flagged USING (user_known, item_known)
GROUP BY user_known, item_known
