-- Every record of every delivery, typed, with the reason for rejecting it if there is one.
WITH records AS (
    SELECT file_id, position, names, list_transform(
        fields,
        lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN field END
    ) AS cells
    FROM ${file_fields}
), named AS (
    SELECT *, cells[list_position(names, 'id')] AS item_id, cells[list_position(names, 'reviews_rating')] AS stars
    FROM records
)
SELECT file_id, position, item_id,
       cells[list_position(names, 'name')] AS item_name,
       cells[list_position(names, 'reviews_username')] AS user_id,
       try_cast(left(stars, 1) AS INT) AS rating,
       cells[list_position(names, 'reviews_title')] AS title,
       cells[list_position(names, 'reviews_text')] AS text,
       cells[list_position(names, 'user_sentiment')] AS sentiment,
       CASE WHEN NOT list_has_all(names, ['id', 'name', 'reviews_username', 'reviews_rating', 'reviews_title',
                                          'reviews_text', 'user_sentiment']) THEN 'missing_column'
            WHEN len(cells) <> len(names) THEN 'field_count'
            WHEN item_id IS NULL THEN 'no_item'
            WHEN NOT regexp_full_match(stars, '[1-5](\.0)?') THEN 'bad_rating'
       END AS reason
FROM named
