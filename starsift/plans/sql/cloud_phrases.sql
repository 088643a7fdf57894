WITH occurrences AS ${cloud_occurrences}, words AS (
    SELECT sentiment, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY sentiment)::DOUBLE AS total
    FROM occurrences GROUP BY sentiment, word
), margins AS (
    SELECT pairs.*, x.n AS a, y.n AS b, x.total
    FROM (SELECT sentiment, word, next_word, count(*) AS c FROM occurrences GROUP BY ALL) pairs
    JOIN words x USING (sentiment, word)
    JOIN words y ON y.sentiment = pairs.sentiment AND y.word = next_word
), cells AS (
    SELECT *, unnest([c, a - c, b - c, total - a - b + c]) AS observed,
           unnest([a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)]) / total AS by_chance
    FROM margins
)
SELECT sentiment, word, next_word, c AS n, a * b / total AS expected,
       2 * sum(if(observed > 0 AND by_chance > 0, observed * ln(observed / by_chance), 0)) AS score
FROM cells
GROUP BY ALL
HAVING min(observed) >= 0 AND score > 30
