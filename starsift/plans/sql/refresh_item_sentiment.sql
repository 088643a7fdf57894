WITH merged AS ${merge_review_changes}
SELECT item_id, coalesce(earlier.n_reviews, 0) AS old_n_reviews, coalesce(earlier.n_positive, 0) AS old_n_positive,
       coalesce(later.n_reviews, 0) AS n_reviews, coalesce(later.n_positive, 0) AS n_positive,
       coalesce(later.positive_rate, 0) AS positive_rate
FROM ${item_sentiment} AS earlier
FULL JOIN (WITH reviews AS (SELECT * FROM merged) SELECT * FROM ${item_sentiment}) AS later USING (item_id)
