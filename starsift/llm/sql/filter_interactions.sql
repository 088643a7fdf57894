WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
    FROM documents
), judged AS (
    SELECT part,
           if(len(words) < 50, 'A', '')
           || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id IS DISTINCT FROM first_id, 'E', '') AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, CAST(unnest(range(1, 6)) AS INTEGER) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
           count(*) FILTER (NOT gone AND fails_here) AS removed,
           count(*) FILTER (gone AND fails_here) AS redundant,
           count(*) FILTER (fails = filter_order[step]) AS unique_fails,
           count(*) FILTER (NOT gone AND fails_here AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails_here AND toxic) AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM counted
