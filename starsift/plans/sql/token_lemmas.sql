WITH tagged AS (
    SELECT token, n, coalesce(tag, 'NN') AS tag,
           CASE left(tag, 1) WHEN 'J' THEN 'a' WHEN 'V' THEN 'v' WHEN 'R' THEN 'r' ELSE 'n' END AS pos
    FROM (SELECT token, count(*) AS n FROM (SELECT unnest(token_list) AS token FROM ${tokenized_reviews}) GROUP BY ALL)
    LEFT JOIN word_tags USING (token)
), rewrites(pos, ending, base_ending) AS (
    VALUES ('n', 's', ''), ('n', 'ses', 's'), ('n', 'ves', 'f'), ('n', 'xes', 'x'), ('n', 'zes', 'z'),
           ('n', 'ches', 'ch'), ('n', 'shes', 'sh'), ('n', 'men', 'man'), ('n', 'ies', 'y'),
           ('v', 's', ''), ('v', 'ies', 'y'), ('v', 'es', 'e'), ('v', 'es', ''),
           ('v', 'ed', 'e'), ('v', 'ed', ''), ('v', 'ing', 'e'), ('v', 'ing', ''),
           ('a', 'er', ''), ('a', 'est', ''), ('a', 'er', 'e'), ('a', 'est', 'e')
), forms AS (
    SELECT token, pos, token AS lemma FROM tagged
    UNION ALL
    SELECT token, pos, lemma FROM tagged JOIN word_exceptions USING (token, pos)
    UNION ALL
    SELECT token, pos, left(token, length(token) - length(ending)) || base_ending
    FROM tagged ANTI JOIN word_exceptions USING (token, pos) JOIN rewrites USING (pos)
    WHERE ends_with(token, ending)
), shortest AS (
    SELECT token, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM forms SEMI JOIN word_lemmas USING (lemma, pos)
    GROUP BY token
)
SELECT token, n, tag, pos, coalesce(lemma, token) AS lemma FROM tagged LEFT JOIN shortest USING (token)
