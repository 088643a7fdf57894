WITH phrases AS ${cloud_phrases}, changes AS (
    SELECT sentiment, word AS term, 1 AS change FROM ${cloud_occurrences}
    UNION ALL SELECT sentiment, word || ' ' || next_word, n FROM phrases
    UNION ALL SELECT sentiment, unnest([word, next_word]), -n FROM phrases
)
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY sum(change) DESC, term)::INT AS rank, term,
       sum(change)::BIGINT AS n
FROM changes
GROUP BY sentiment, term
HAVING sum(change) > 0
QUALIFY rank <= 100
