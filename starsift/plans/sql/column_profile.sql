SELECT column_name,
       CASE WHEN column_type = 'BIGINT' THEN 'bigint' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' END AS data_type,
       (SELECT count(*) FROM reviews) AS n_rows, n_non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM reviews) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null)
JOIN (DESCRIBE reviews) USING (column_name)
