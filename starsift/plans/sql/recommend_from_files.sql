WITH reviews AS MATERIALIZED (
    SELECT *, row_number() OVER () AS review_id FROM ${file_records} WHERE reason IS NULL
), train AS (
    SELECT user_id, item_id, avg(rating) AS rating
    FROM reviews
    WHERE sentiment IS NOT NULL AND rating >= 1
      AND ('0x' || md5('31:' || user_id || ':' || item_id)[:8])::BIGINT / 4294967296 >= 0.3
    GROUP BY ALL
)
SELECT * EXCLUDE (candidate_rank) FROM ${reranked_candidates} WHERE rank <= 5
