-- Every review under every saved model. The label is null for an unlabelled review.
SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
FROM (
    SELECT reviews.*, model_id, (sentiment = 'Positive')::INT AS label, intercept + coalesce(evidence, 0) AS margin
    FROM reviews
    CROSS JOIN saved_models
    LEFT JOIN (
        SELECT review_id, model_id, sum(tf * idf * coef) / nullif(sqrt(sum((tf * idf) ** 2)), 0) AS evidence
        FROM ${review_terms} JOIN model_terms USING (term)
        GROUP BY ALL
    ) USING (review_id, model_id)
)
