WITH train AS ${train_cells}, relevant AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS ideal_rank
    FROM ${test_cells} ANTI JOIN train USING (user_id, item_id) SEMI JOIN train AS known USING (user_id)
    WHERE rating >= 4
), methods(method) AS (
    VALUES ('user'), ('item'), ('reranked')
), lists AS (
    SELECT 'user' AS method, user_id, item_id, rank FROM ${build_user_recommender} WHERE rank <= 5
    UNION ALL
    SELECT 'item', user_id, item_id, rank FROM ${build_item_recommender}
    UNION ALL
    SELECT 'reranked', user_id, item_id, rank FROM ${recommend_top_five}
), per_user AS (
    SELECT method, user_id, count(rank) AS hits, count(*) AS n_relevant,
           coalesce(sum(1 / log2(rank + 1)), 0) / sum(1 / log2(ideal_rank + 1)) FILTER (ideal_rank <= 5) AS ndcg
    FROM relevant CROSS JOIN methods LEFT JOIN lists USING (method, user_id, item_id)
    GROUP BY ALL
)
SELECT method, count(user_id) AS n_users, avg((hits > 0)::INT) AS hit_rate, avg(hits / 5) AS "precision",
       avg(hits / n_relevant) AS recall, avg(ndcg) AS ndcg
FROM methods LEFT JOIN per_user USING (method)
GROUP BY method
