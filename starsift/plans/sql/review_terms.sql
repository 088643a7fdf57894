-- Every review's words and word pairs with their counts. The label is null for an unlabelled review.
WITH words AS (
    SELECT review_id, label, word, lead(word) OVER (PARTITION BY review_id ORDER BY place) AS next_word
    FROM (
        SELECT review_id, label, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
        FROM (SELECT review_id, label, regexp_extract_all(clean_text, '[^ \t\n\v\f\r]+') AS runs FROM ${cleaned_texts})
    ) ANTI JOIN stop_words USING (word)
)
SELECT review_id, label, term, count(*)::INT AS tf
FROM (SELECT review_id, label, unnest([word, word || ' ' || next_word]) AS term FROM words)
WHERE term IS NOT NULL
GROUP BY ALL
