WITH merged AS ${merge_review_changes}
SELECT item_id, other_item_id, coalesce(later.n_common, 0) AS n_common, later.similarity,
       earlier.similarity AS old_similarity
FROM ${item_similarity} AS earlier
FULL JOIN (WITH reviews AS (SELECT * FROM merged) SELECT * FROM ${item_similarity}) AS later
    USING (item_id, other_item_id)
