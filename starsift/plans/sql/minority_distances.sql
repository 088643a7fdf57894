-- The squared distance between every two minority reviews of the train set.
WITH minority AS (
    SELECT review_id
    FROM reviews JOIN ${split_reviews} USING (review_id)
    WHERE sentiment_split = 'train'
      AND (sentiment = 'Positive')::INT = (SELECT first(label ORDER BY n_train, label) FROM ${class_balance})
), weights AS (
    SELECT * FROM ${tfidf_weights} JOIN minority USING (review_id)
), lengths AS (
    SELECT review_id, coalesce(sum(weight ** 2), 0) AS square FROM minority LEFT JOIN weights USING (review_id) GROUP BY ALL
), dots AS (
    SELECT a.review_id, b.review_id AS neighbour_id, sum(a.weight * b.weight) AS dot
    FROM weights AS a JOIN weights AS b USING (term)
    GROUP BY ALL
)
SELECT a.review_id, b.review_id AS neighbour_id,
       abs(round(a.square + b.square - 2 * coalesce(dot, 0), 6)) AS squared_distance
FROM lengths AS a
JOIN lengths AS b ON a.review_id <> b.review_id
LEFT JOIN dots ON dots.review_id = a.review_id AND dots.neighbour_id = b.review_id
