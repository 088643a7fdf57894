SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sum(weight), 6) DESC, term)::INT AS rank,
       term, sum(weight) AS total_weight, count(*) AS n_reviews
FROM ${tfidf_weights} JOIN reviews USING (review_id)
WHERE sentiment = 'Negative'
GROUP BY item_id, term
QUALIFY rank <= 10
