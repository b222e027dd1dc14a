WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
