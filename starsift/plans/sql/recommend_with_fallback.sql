WITH train AS ${train_cells}, requesters AS (
    SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL
), personal AS (
    SELECT user_id, rank AS place, item_id, 'personal' AS source, positive_rate
    FROM ${recommend_top_five} JOIN requesters USING (user_id)
), popular AS (
    SELECT 5 + row_number() OVER (ORDER BY positive_rate DESC, n_raters DESC, item_id) AS place, item_id,
           'fallback' AS source, positive_rate
    FROM (SELECT item_id, count(*) AS n_raters FROM train GROUP BY item_id ORDER BY n_raters DESC, item_id LIMIT 20)
    JOIN ${item_sentiment} USING (item_id)
), offers AS (
    SELECT * FROM personal
    UNION ALL
    SELECT * FROM (SELECT * FROM requesters, popular)
    ANTI JOIN personal USING (user_id, item_id) ANTI JOIN train USING (user_id, item_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, item_id, source, positive_rate
FROM offers
QUALIFY rank <= 5
