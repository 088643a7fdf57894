SELECT file.file_id, count(record.file_id) AS n_records, count(record.file_id) - count(reason) AS n_accepted,
       count(*) FILTER (reason = 'missing_column') AS n_missing_column,
       count(*) FILTER (reason = 'field_count') AS n_field_count,
       count(*) FILTER (reason = 'no_item') AS n_no_item,
       count(*) FILTER (reason = 'bad_rating') AS n_bad_rating,
       copy_of
FROM (SELECT file_id, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of FROM review_files) AS file
LEFT JOIN ${file_records} AS record ON record.file_id = file.file_id
GROUP BY file.file_id, copy_of
