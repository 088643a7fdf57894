WITH train AS ${train_cells}
SELECT user_id, rank, item_id, item_name, score
FROM ${user_based_ranking} LEFT JOIN ${display_names} USING (item_id)
WHERE rank <= 20
