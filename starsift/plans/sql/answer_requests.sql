SELECT request_id, user_id, rank, item_id, item_name, positive_rate
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests) JOIN ${recommend_top_five} USING (user_id)
