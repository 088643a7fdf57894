SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_reviews
FROM ${merge_review_changes}
WHERE sentiment IS NOT NULL AND user_id IS NOT NULL AND rating >= 1
GROUP BY ALL
