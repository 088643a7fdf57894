SELECT if(('0x' || md5('31:' || review_id)[:8])::BIGINT / 4294967296 < 0.3, 'test', 'train') AS split,
       user_id, item_id, avg(rating) AS rating, count(*) AS n_reviews
FROM reviews
WHERE sentiment IS NOT NULL AND user_id IS NOT NULL AND rating >= 1
GROUP BY ALL
