SELECT file_id, item_id, item_name, user_id, rating, title, text, sentiment,
       row_number() OVER (PARTITION BY file_id, item_id, item_name, user_id, rating, title, text, sentiment)::INT
           AS occurrence
FROM ${file_records}
WHERE reason IS NULL
