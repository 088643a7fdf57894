SELECT term, count(*) AS df, ln((1 + (SELECT count(sentiment) FROM reviews)) / (1 + count(*))) + 1 AS idf
FROM ${review_terms}
WHERE label IS NOT NULL
GROUP BY term
