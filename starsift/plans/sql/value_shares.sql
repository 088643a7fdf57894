WITH labelled AS (SELECT sentiment, rating::VARCHAR AS rating FROM reviews WHERE sentiment IS NOT NULL)
SELECT column_name, value, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM labelled) AS percent
FROM (UNPIVOT labelled ON sentiment, rating INTO NAME column_name VALUE value)
GROUP BY column_name, value
