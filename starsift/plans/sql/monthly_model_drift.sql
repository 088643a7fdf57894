SELECT coalesce(strftime(make_timestamp(epoch_us(reviewed_at)), '%Y-%m'), 'unknown') AS month,
       count(*) AS n_reviews, count(sentiment) AS n_labelled, avg(prediction) AS positive_rate,
       avg((label = prediction)::INT) AS accuracy, sum(unknown_words) / sum(words) AS unknown_word_share
FROM ${live_predictions}
LEFT JOIN (
    SELECT review_id, sum(tf) AS words, sum(if(idf IS NULL, tf, 0)) AS unknown_words
    FROM ${review_terms}
    LEFT JOIN (SELECT * FROM model_terms WHERE model_id = (SELECT max(model_id) FROM saved_models)) USING (term)
    WHERE NOT contains(term, ' ')
    GROUP BY review_id
) USING (review_id)
GROUP BY ALL
