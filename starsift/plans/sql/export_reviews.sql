SELECT review_id::VARCHAR AS review_id, fields[1] AS item_id, fields[2] AS item_name, fields[3] AS user_id,
       rating::DOUBLE AS rating, fields[4] AS title, fields[5] AS text, fields[6] AS sentiment
FROM (
    SELECT review_id, rating, list_transform(
        [item_id, item_name, user_id, title, text, sentiment],
        lambda field: if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan'), NULL, field)
    ) AS fields
    FROM reviews
)
