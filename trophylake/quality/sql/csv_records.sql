-- Every record of every landed file, judged against its header.
WITH records AS (
    SELECT file_id, record_no, count(*) AS n_fields, bool_or(unclosed) AS unclosed FROM csv_fields GROUP BY ALL
)
SELECT file_id, record_no, first(n_fields) OVER (PARTITION BY file_id ORDER BY record_no) AS n_columns,
       CASE WHEN record_no = 0 THEN 'header'
            WHEN unclosed THEN 'unclosed'
            WHEN n_fields < n_columns THEN 'short'
            WHEN n_fields > n_columns THEN 'long'
            ELSE 'good' END AS verdict
FROM records
