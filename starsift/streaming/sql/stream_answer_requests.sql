SELECT request_id, user_id,
       CASE WHEN count(rank) > 0 THEN 'ok'
            WHEN user_id IN (SELECT user_id FROM ${train_cells}) THEN 'no_candidates'
            ELSE 'unknown_user' END AS status,
       count(rank)::INT AS n_items, coalesce(string_agg(item_id, ',' ORDER BY rank), '') AS item_ids
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests) LEFT JOIN ${recommend_top_five} USING (user_id)
GROUP BY request_id, user_id
