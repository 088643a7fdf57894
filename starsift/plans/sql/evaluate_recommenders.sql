SELECT *, row_number() OVER (ORDER BY round(rmse, 6) NULLS LAST, method)::INT AS rank
FROM (
    SELECT 'user' AS method, count(*) AS n_cells, sqrt(avg((scaled - rating) ** 2)) AS rmse FROM ${user_holdout_predictions}
    UNION ALL
    SELECT 'item', count(*), sqrt(avg((scaled - rating) ** 2)) FROM ${item_holdout_predictions}
)
