SELECT *, n_negative >= 3 AND n_negative > n_reviews / 2 AS alert
FROM (
    SELECT item_id, date_trunc('week', make_timestamp(epoch_us(reviewed_at)))::DATE AS week_start,
           count(*) AS n_reviews, count(*) FILTER (prediction = 0) AS n_negative
    FROM ${live_predictions}
    WHERE reviewed_at IS NOT NULL
    GROUP BY ALL
)
