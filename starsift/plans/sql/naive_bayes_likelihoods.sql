WITH words AS (
    SELECT review_id, label, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
    FROM ${review_terms} JOIN ${tfidf_vocabulary} USING (term)
    WHERE label IS NOT NULL AND NOT contains(term, ' ')
), train AS (
    SELECT review_id, (sentiment = 'Positive')::INT AS label
    FROM reviews JOIN ${split_reviews} USING (review_id)
    WHERE study_split = 'train'
), sums AS (
    SELECT term, label, coalesce(total, 0) AS weight_sum, log_prior
    FROM (SELECT DISTINCT term FROM words)
    CROSS JOIN (SELECT label, ln(count(*) / (SELECT count(*) FROM train)) AS log_prior FROM train GROUP BY label)
    LEFT JOIN (SELECT term, label, sum(weight) AS total FROM words SEMI JOIN train USING (review_id) GROUP BY ALL)
        USING (term, label)
)
SELECT term, label, weight_sum, ln((weight_sum + 1) / sum(weight_sum + 1) OVER (PARTITION BY label)) AS log_likelihood,
       log_prior
FROM sums
