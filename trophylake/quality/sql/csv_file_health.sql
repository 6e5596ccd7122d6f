-- Sound and broken records per file.
SELECT file_id, file_name, source_folder, coalesce(max(n_columns), 0)::INT AS n_columns,
       count(*) FILTER (verdict = 'good') AS n_good, count(*) FILTER (verdict = 'short') AS n_short,
       count(*) FILTER (verdict = 'long') AS n_long, count(*) FILTER (verdict = 'unclosed') AS n_unclosed,
       CASE WHEN n_short + n_long + n_unclosed > 0 THEN 'damaged' WHEN n_good > 0 THEN 'ok' ELSE 'empty' END AS status
FROM raw_files LEFT JOIN csv_records USING (file_id)
GROUP BY file_id, file_name, source_folder
