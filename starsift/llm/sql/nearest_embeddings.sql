WITH usable AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id,
           CAST(coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, d.vector)]), 0) AS BIGINT) AS score
    FROM usable q JOIN usable d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
