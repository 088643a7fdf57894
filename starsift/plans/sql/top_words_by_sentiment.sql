SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS n
FROM (
    SELECT sentiment, unnest(string_split(clean_text, ' ')) AS word
    FROM ${cleaned_texts}
    WHERE sentiment IN ('Positive', 'Negative') AND clean_text <> ''
)
GROUP BY sentiment, word
QUALIFY rank <= 100
