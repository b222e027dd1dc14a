WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE embedding IS NOT NULL
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY distance, neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM codes q, LATERAL (
    SELECT vec_id AS neighbor_id, bit_count(xor(q.code, code))::INT AS distance
    FROM codes ORDER BY distance, neighbor_id LIMIT 10
)
WHERE q.vec_id % 20 = 0
