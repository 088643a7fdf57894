-- Every word of the two word clouds with the word after it, plurals folded.
WITH placed AS (
    SELECT sentiment, review_id, generate_subscripts(words, 1) AS place,
           regexp_replace(unnest(words), '''s$', '') AS word
    FROM (SELECT *, regexp_extract_all(clean_text, '[\pL\pN_][\pL\pN_'']*') AS words FROM ${cleaned_texts})
    WHERE sentiment IN ('Positive', 'Negative')
), kept AS (
    SELECT * FROM placed ANTI JOIN stop_words USING (word)
), folded AS (
    SELECT kept.sentiment, review_id, place, coalesce(singular.word, kept.word) AS word
    FROM kept LEFT JOIN (SELECT DISTINCT sentiment, word FROM kept WHERE word NOT LIKE '%s') singular
    ON kept.sentiment = singular.sentiment AND kept.word = singular.word || 's'
)
SELECT this.sentiment, this.word, following.word AS next_word
FROM folded this LEFT JOIN folded following ON this.review_id = following.review_id AND this.place + 1 = following.place
