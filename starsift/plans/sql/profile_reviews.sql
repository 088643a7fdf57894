SELECT (SELECT count(*) FROM reviews) AS n_reviews, count(*) AS n_labelled,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (clean_text = '') AS n_empty, avg(n_words) AS mean_words,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(n_words) = max(n_words) THEN 0 ELSE skewness(n_words) END AS skew_words,
       100 * avg(label) AS positive_percent, 100 * avg(coalesce(rating = 5, false)::INT) AS five_star_percent
FROM ${cleaned_texts}
WHERE sentiment IS NOT NULL
