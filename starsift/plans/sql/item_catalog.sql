SELECT item_id, item_name, count(*) AS n_reviews, count(*) OVER (PARTITION BY item_id)::INT AS n_names,
       item_name = min(item_name) OVER (PARTITION BY item_id) AS is_display
FROM reviews
WHERE sentiment IS NOT NULL AND user_id IS NOT NULL AND item_name IS NOT NULL
GROUP BY item_id, item_name
