WITH lengths AS (SELECT n_words::BIGINT AS n_words FROM ${clean_reviews}), span AS (
    SELECT min(n_words) - 0.5 * (min(n_words) = max(n_words))::INT AS low,
           greatest(max(n_words) - min(n_words), 1) * 0.01 AS width
    FROM lengths
    HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, low + bin::INT * width AS lo, low + (bin::INT + 1) * width AS hi
    FROM span, range(100) AS numbers(bin)
)
SELECT bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi, count(n_words) AS n
FROM bins LEFT JOIN lengths ON n_words >= lo AND (n_words < hi OR bin = 99)
GROUP BY ALL
