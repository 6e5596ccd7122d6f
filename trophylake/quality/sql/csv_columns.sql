-- The first position of each name in each file's header.
SELECT file_id, lower(trim(value, ' ')) AS column_name, min(field_no) AS field_no
FROM csv_fields
WHERE record_no = 0 AND column_name <> ''
GROUP BY ALL
