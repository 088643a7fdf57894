SELECT *, coalesce(n_cells / nullif(n_rows * n_columns, 0), 0) AS density
FROM (
    SELECT split || '_ratings' AS matrix, count(DISTINCT user_id) AS n_rows, count(DISTINCT item_id) AS n_columns,
           count(item_id) AS n_cells
    FROM (VALUES ('train'), ('test')) AS splits(split) LEFT JOIN ${rating_matrix} USING (split)
    GROUP BY split
    UNION ALL
    SELECT 'review_terms', (SELECT count(sentiment) FROM reviews), count(DISTINCT term), count(*)
    FROM ${review_terms}
    WHERE label IS NOT NULL
)
