-- The sound records of all achievement files, bound by column name.
SELECT file_id, source_folder,
       max(value) FILTER (column_name = 'achievementid') AS achievementid,
       max(value) FILTER (column_name = 'gameid') AS gameid,
       max(value) FILTER (column_name = 'title') AS title,
       max(value) FILTER (column_name = 'description') AS description,
       max(value) FILTER (column_name = 'rarity') AS rarity
FROM raw_files
JOIN csv_records USING (file_id)
JOIN csv_fields USING (file_id, record_no)
LEFT JOIN csv_columns USING (file_id, field_no)
WHERE file_name = 'achievements.csv' AND verdict = 'good'
GROUP BY file_id, source_folder, record_no
