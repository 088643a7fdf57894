SELECT request_id, user_id, review_id, item_id, rating, wait // 1000000 AS seconds_after
FROM (SELECT *, epoch_us(reviewed_at) - epoch_us(requested_at) AS wait FROM rec_requests JOIN reviews USING (user_id))
WHERE wait > 0 AND wait <= 168 * 3600000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY wait, review_id) = 1
