SELECT request_id, user_id, method, rank, item_id, item_name, score
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests)
JOIN (
    SELECT 'user' AS method, * FROM ${build_user_recommender} WHERE rank <= 5
    UNION ALL
    SELECT 'item', * FROM ${build_item_recommender}
) USING (user_id)
