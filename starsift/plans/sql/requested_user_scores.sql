WITH train AS ${train_cells}
SELECT user_id, item_id, by_user.score AS user_score, by_item.score AS item_score,
       CASE WHEN by_user.rank <= 20 THEN by_user.rank END AS user_rank,
       CASE WHEN by_item.rank <= 20 THEN by_item.rank END AS item_rank
FROM ${user_based_ranking} AS by_user JOIN ${item_based_ranking} AS by_item USING (user_id, item_id)
WHERE least(by_user.rank, by_item.rank) <= 20 AND user_id IN (SELECT user_id FROM rec_requests)
