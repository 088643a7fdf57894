SELECT review_id, label, split,
       CASE WHEN split = 'train'
            THEN (row_number() OVER (PARTITION BY split, label ORDER BY digest, review_id) - 1) % 3 END::INT AS fold
FROM (
    SELECT *, if(row_number() OVER (ORDER BY digest, review_id) <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM (
        SELECT review_id, (sentiment = 'Positive')::INT AS label, md5('0:' || review_id) AS digest
        FROM reviews
        WHERE sentiment IS NOT NULL
    )
)
