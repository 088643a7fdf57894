WITH train AS ${train_cells}
SELECT * EXCLUDE (candidate_rank) FROM ${reranked_candidates} WHERE rank <= 5
