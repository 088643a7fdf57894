-- Every review with its full text and its list of tokens.
SELECT *, list_filter(
    list_transform(
        string_split(lower(full_text), ' '),
        lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
    ),
    lambda token: token <> '' AND NOT regexp_matches(token, '\p{Nd}') AND NOT list_contains(stop_list, token)
) AS token_list
FROM (
    SELECT *, coalesce(title, '') || ' ' || coalesce(text, '') AS full_text,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM reviews
)
