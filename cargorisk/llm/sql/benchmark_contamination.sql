WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
items AS (SELECT *, least(len(words), 13) AS width FROM texts WHERE kind = 'item' AND len(words) > 0),
phrases AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT * FROM items
          UNION ALL SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) FROM texts
                    WHERE kind = 'document')
),
hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS position
    FROM phrases d JOIN phrases i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hit_words USING (id) WHERE kind = 'document' GROUP BY id, len(words)
