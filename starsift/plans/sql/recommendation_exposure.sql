WITH train AS ${train_cells}
SELECT item_id, n_raters, count(rank) AS n_candidate, count(*) FILTER (candidate_rank <= 5) AS n_top_by_score,
       count(*) FILTER (rank <= 5) AS n_recommended, count(*) FILTER (rank <= 5 AND candidate_rank > 5) AS n_promoted
FROM (SELECT item_id, count(*) AS n_raters FROM train GROUP BY item_id) LEFT JOIN ${reranked_candidates} USING (item_id)
GROUP BY ALL
