WITH kept AS (SELECT * FROM ${test_cells} SEMI JOIN ${train_cells} USING (item_id)), scores AS (
    SELECT own.user_id, own.item_id, own.rating, sum(similarity * other.rating) AS score
    FROM kept AS own
    JOIN kept AS other USING (user_id)
    JOIN ${item_similarity} AS cosines ON cosines.item_id = own.item_id AND other_item_id = other.item_id
    GROUP BY ALL
)
SELECT * EXCLUDE (low, high), if(high - low < 1e-9, 1, 1 + 4 * (score - low) / (high - low)) AS scaled
FROM (SELECT *, min(score) OVER own AS low, max(score) OVER own AS high FROM scores WINDOW own AS (PARTITION BY user_id))
