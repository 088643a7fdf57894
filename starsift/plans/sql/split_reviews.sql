SELECT review_id,
       if(('0x' || md5('0:' || review_id)[:8])::BIGINT / 4294967296 < 0.2, 'test', 'train') AS sentiment_split,
       if(('0x' || md5('23:' || review_id)[:8])::BIGINT / 4294967296 < 0.2, 'test', 'train') AS study_split,
       CASE WHEN user_id IS NOT NULL
            THEN if(('0x' || md5('31:' || review_id)[:8])::BIGINT / 4294967296 < 0.3, 'test', 'train') END AS rating_split
FROM reviews
WHERE sentiment IS NOT NULL
