WITH kept AS (SELECT * FROM ${test_cells} SEMI JOIN ${train_cells} USING (user_id)), scores AS (
    SELECT own.user_id, own.item_id, own.rating, sum(similarity * peer.rating) AS score
    FROM kept AS own
    JOIN kept AS peer USING (item_id)
    JOIN ${user_similarity} AS cosines ON cosines.user_id = own.user_id AND neighbour_id = peer.user_id
    GROUP BY ALL
)
SELECT * EXCLUDE (low, high), if(high - low < 1e-9, 1, 1 + 4 * (score - low) / (high - low)) AS scaled
FROM (SELECT *, min(score) OVER item AS low, max(score) OVER item AS high FROM scores WINDOW item AS (PARTITION BY item_id))
