WITH RECURSIVE train AS ${train_cells}, links AS (
    SELECT DISTINCT a.item_id, b.item_id AS other_item_id FROM train AS a JOIN train AS b USING (user_id)
), reached(item_id, origin) AS (
    SELECT item_id, item_id FROM train
    UNION
    SELECT other_item_id, origin FROM reached JOIN links USING (item_id) WHERE origin < other_item_id
), placed AS (
    SELECT item_id, min(origin) AS component FROM reached GROUP BY item_id
)
SELECT item_id, component, n_items, n_users, n_cells
FROM placed JOIN (
    SELECT component, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users, count(*) AS n_cells
    FROM train JOIN placed USING (item_id)
    GROUP BY component
) USING (component)
