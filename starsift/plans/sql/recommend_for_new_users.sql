WITH train AS ${train_cells},
newcomers AS (SELECT * FROM ${test_cells} ANTI JOIN train USING (user_id)),
unit AS (
    SELECT *, rating / sqrt(sum(rating ** 2) OVER (PARTITION BY user_id)) AS weight
    FROM (SELECT *, false AS is_new FROM train UNION ALL SELECT *, true FROM newcomers)
), cosines AS (
    SELECT a.user_id, b.user_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM unit AS a JOIN unit AS b USING (item_id)
    WHERE a.is_new AND NOT b.is_new
    GROUP BY ALL
), candidates AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS candidate_rank
    FROM (
        SELECT cosines.user_id, item_id, sum(similarity * rating) AS score
        FROM cosines JOIN train ON train.user_id = neighbour_id
        GROUP BY ALL
    ) ANTI JOIN newcomers USING (user_id, item_id)
    QUALIFY candidate_rank <= 20
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY positive_rate DESC, candidate_rank)::INT AS rank,
       item_id, item_name, score, positive_rate
FROM candidates JOIN ${item_sentiment} USING (item_id)
QUALIFY rank <= 5
