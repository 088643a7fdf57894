WITH merged AS ${merge_review_changes}
SELECT user_id, item_id, earlier.rank AS old_rank, later.rank AS new_rank,
       CASE WHEN earlier.rank IS NULL THEN 'added' WHEN later.rank IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM ${recommend_top_five} AS earlier
FULL JOIN (WITH reviews AS (SELECT * FROM merged) SELECT * FROM ${recommend_top_five}) AS later
    USING (user_id, item_id)
WHERE earlier.rank IS DISTINCT FROM later.rank
