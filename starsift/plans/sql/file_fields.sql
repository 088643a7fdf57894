-- The fields of every record of every delivery, beside the names in its header. Quoting must be sound.
WITH lines AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records FROM review_files)
), fields AS (
    SELECT file_id, place, list_transform(
        regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM lines
)
SELECT file_id, body.place - 1 AS position, head.fields AS names, body.fields
FROM fields AS body JOIN fields AS head USING (file_id)
WHERE head.place = 1 AND body.place > 1
