WITH sides AS ${split_reviews}, words AS (
    SELECT * FROM ${review_terms} JOIN sides USING (review_id) WHERE NOT contains(term, ' ')
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM sides WHERE study_split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM words
    WHERE study_split = 'train'
    GROUP BY term
)
SELECT review_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM words JOIN vocabulary USING (term)
WHERE study_split = 'test'
