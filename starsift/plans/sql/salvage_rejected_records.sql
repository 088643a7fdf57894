WITH rejected AS (
    SELECT file_id, position, reason, names, fields,
           len(fields) - len(names) AS surplus, list_position(names, 'reviews_text') AS t
    FROM ${file_records} JOIN ${file_fields} USING (file_id, position)
    WHERE reason IS NOT NULL
), ways AS (
    SELECT *, false AS rejoined FROM rejected
    UNION ALL
    SELECT * REPLACE (
        fields[:t - 1] || [array_to_string(fields[t:t + surplus], ',')] || fields[t + surplus + 1:] AS fields
    ), true
    FROM rejected WHERE surplus > 0 AND t > 0
), readings AS (
    SELECT *, list_transform(
               fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN f END
           ) AS cells,
           cells[list_position(names, 'id')] AS item_id,
           cells[list_position(names, 'reviews_rating')] AS written,
           cells[list_position(names, 'user_sentiment')] AS sentiment,
           regexp_extract(
               lower(written), '^ *([1-5]|one|two|three|four|five)([.,]0+)?( */ *5| out of (5|five))?( *stars?)? *$', 1
           ) AS word,
           coalesce(try_cast(word AS INT), list_position(['one', 'two', 'three', 'four', 'five'], word)) AS rating
    FROM ways
), only_reading AS (
    SELECT * FROM readings
    WHERE surplus = 0 OR rating IS NOT NULL AND coalesce(lower(sentiment) IN ('positive', 'neutral', 'negative'), true)
    QUALIFY count(*) OVER (PARTITION BY file_id, position) = 1
), mended AS (
    SELECT file_id, position,
           concat_ws(',', CASE WHEN reason = 'missing_column' THEN 'absent_column' END,
                     CASE WHEN surplus < 0 THEN 'padded' WHEN rejoined THEN 'rejoined' WHEN surplus > 0 THEN 'trimmed' END,
                     CASE WHEN NOT regexp_full_match(written, '[1-5](\.0)?')
                          THEN if(rating IS NULL, 'rating_blanked', 'rating_read') END) AS repairs,
           item_id, cells[list_position(names, 'name')] AS item_name,
           cells[list_position(names, 'reviews_username')] AS user_id, rating,
           cells[list_position(names, 'reviews_title')] AS title,
           cells[list_position(names, 'reviews_text')] AS text, sentiment
    FROM only_reading WHERE item_id IS NOT NULL
)
SELECT file_id, position, 0 AS piece, rejected.reason,
       CASE WHEN only_reading.names IS NULL THEN 'field_count' WHEN mended.item_id IS NULL THEN 'no_item' END AS fault,
       mended.* EXCLUDE (file_id, position)
FROM rejected LEFT JOIN only_reading USING (file_id, position) LEFT JOIN mended USING (file_id, position)
