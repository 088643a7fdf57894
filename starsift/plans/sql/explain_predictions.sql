SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY round(contribution, 6), term)::INT AS rank,
       term, contribution
FROM (
    SELECT review_id, term,
           tf * idf * coef / nullif(sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY review_id)), 0) AS contribution
    FROM ${live_predictions} JOIN ${review_terms} USING (review_id) JOIN model_terms USING (model_id, term)
    WHERE prediction = 0
)
WHERE contribution < 0
QUALIFY rank <= 3
