-- Every field of every landed file. Record 0 is the header; empty lines are no records.
WITH files AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                              '"(?:[^"]|"")*\z|(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM raw_files
), tokens AS (
    SELECT file_id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token FROM files
), lines AS (
    SELECT *, regexp_full_match(token, '"(?:[^"]|"")*') AS unclosed,
           regexp_replace(token, '(,|\r?\n)\z', '') AS text,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY text <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY file_id, line ORDER BY token_no) AS field_no, unclosed,
       nullif(CASE WHEN starts_with(text, '"')
                   THEN replace(regexp_replace(text, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                   ELSE text END, '') AS value
FROM filled
