-- Every review, labelled or not, with its cleaned text and label.
WITH tokenized AS ${tokenized_reviews}, sentences AS (
    SELECT review_id, string_agg(lemma, ' ' ORDER BY place) AS sentence
    FROM (SELECT review_id, unnest(token_list) AS token, generate_subscripts(token_list, 1) AS place FROM tokenized)
    JOIN ${token_lemmas} USING (token)
    WHERE length(lemma) >= 2
    GROUP BY review_id
)
SELECT tokenized.*, coalesce(sentence, '') AS clean_text, (sentiment = 'Positive')::INT AS label,
       len(string_split(coalesce(sentence, ''), ' '))::INT AS n_words
FROM tokenized LEFT JOIN sentences USING (review_id)
