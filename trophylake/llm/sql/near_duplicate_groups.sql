WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), shared_counts AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), similar_pairs AS (
    SELECT o.doc_id, other
    FROM shared_counts o JOIN set_sizes a ON a.doc_id = o.doc_id JOIN set_sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM worded
    UNION
    SELECT other, origin FROM reached JOIN similar_pairs USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM similar_pairs p WHERE p.doc_id = s.doc_id) AS n_links
FROM set_sizes s
