SELECT rating, count(*) AS n_reviews, sum(label)::BIGINT AS n_labelled_positive,
       sum(prediction)::BIGINT AS n_predicted_positive, count(*) FILTER (label <> prediction) AS n_disagree,
       avg(probability) AS mean_probability
FROM ${live_predictions}
WHERE sentiment IS NOT NULL AND rating IS NOT NULL
GROUP BY rating
