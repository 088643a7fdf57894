WITH dated AS (
    SELECT *, epoch_us(loaded_at) <= max(epoch_us(loaded_at)) OVER () - 90 * 86400000000 AS is_past,
           sentiment IS NOT NULL AND user_id IS NOT NULL AND rating >= 1 AS usable
    FROM reviews
), train AS (
    SELECT user_id, item_id, avg(rating) AS rating FROM dated WHERE is_past AND usable GROUP BY ALL
), lists AS (
    WITH reviews AS (SELECT * FROM dated WHERE is_past)
    SELECT user_id, item_id, rank FROM ${reranked_candidates} WHERE rank <= 5
), liked AS (
    SELECT DISTINCT user_id, item_id
    FROM dated ANTI JOIN train USING (user_id, item_id) SEMI JOIN train AS known USING (user_id)
    WHERE NOT is_past AND usable AND rating >= 4
)
SELECT user_id, coalesce(list_length, 0)::INT AS n_recommended, count(*)::INT AS n_liked, count(rank)::INT AS n_hits,
       min(rank) AS first_hit_rank
FROM liked
LEFT JOIN lists USING (user_id, item_id)
LEFT JOIN (SELECT user_id, count(*) AS list_length FROM lists GROUP BY user_id) USING (user_id)
GROUP BY ALL
