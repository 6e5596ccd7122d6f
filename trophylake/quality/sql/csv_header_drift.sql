-- Where and when each column name appeared in an export's headers.
WITH headed AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, source_folder) AS n_headers
    FROM raw_files
    WHERE file_id IN (SELECT file_id FROM csv_fields)
)
SELECT file_name, source_folder, column_name, count(*) AS n_files, max(n_headers) - count(*) AS n_files_without,
       count(DISTINCT field_no) AS n_positions, min(delivered_on) AS first_seen, max(delivered_on) AS last_seen
FROM headed JOIN csv_columns USING (file_id)
GROUP BY ALL
