SELECT *, (recall_0 + recall_1) / 2 AS balanced_accuracy
FROM (
    SELECT threshold_percent, count(*) FILTER (called) AS n_called_positive,
           coalesce(avg((NOT called)::INT) FILTER (label = 0), 0) AS recall_0,
           coalesce(avg(called::INT) FILTER (label = 1), 0) AS recall_1,
           coalesce(avg(label) FILTER (called), 0) AS precision_1
    FROM (
        SELECT step::INT AS threshold_percent, label, probability > step / 100 AS called
        FROM range(1, 100) AS steps(step) LEFT JOIN ${live_predictions} ON label IS NOT NULL
    )
    GROUP BY threshold_percent
)
