WITH spaced AS (
    SELECT review_id, regexp_replace(clean_text, '[\t-\r\x{85}\pZ]', ' ', 'g') || ' ' AS text FROM ${clean_reviews}
), marked AS (
    SELECT review_id,
           string_split(regexp_replace(text, '[,:;@#$%&?!*()\[\]{}<>"«»“”‘’„]|\.\.+|--|\. ', ' \0 ', 'g'), ' ') AS pieces
    FROM spaced
), without_endings AS (
    SELECT review_id,
           flatten([string_split(regexp_replace(p, '(.)(n''t|''(s|m|d|ll|re|ve))$', '\1 \2'), ' ') FOR p IN pieces]) AS pieces
    FROM marked
), unfused AS (
    SELECT review_id, flatten([
        if(p IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [p[:3], p[4:]], [p]) FOR p IN pieces
    ]) AS pieces
    FROM without_endings
)
SELECT review_id, array_to_string(kept, ' ') AS words, len(kept)::INT AS n_words
FROM (
    SELECT review_id, [p FOR p IN pieces IF p <> '' AND NOT list_contains(skipped, p)] AS kept
    FROM unfused, (SELECT coalesce(list(word), []) AS skipped FROM stop_words)
)
