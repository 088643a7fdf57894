WITH merged AS ${merge_review_changes}
SELECT term, coalesce(earlier.df, 0) AS old_df, later.df, later.idf
FROM (WITH reviews AS (SELECT * FROM merged) SELECT * FROM ${tfidf_vocabulary}) AS later
LEFT JOIN ${tfidf_vocabulary} AS earlier USING (term)
