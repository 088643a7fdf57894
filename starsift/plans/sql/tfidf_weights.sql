SELECT review_id, term, tf, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM ${review_terms} JOIN ${tfidf_vocabulary} USING (term)
WHERE label IS NOT NULL
