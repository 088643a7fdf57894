SELECT user_id, rank, item_id, item_name, score
FROM ${item_based_ranking} LEFT JOIN ${display_names} USING (item_id)
WHERE rank <= 5
