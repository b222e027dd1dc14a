-- uses: check_required_values, check_primary_keys, check_foreign_keys, check_table_constraints
WITH files AS (
    SELECT delivery_id, 'warehouses' AS file FROM warehouse_feed
    UNION SELECT delivery_id, 'cargo' FROM cargo_feed
    UNION SELECT delivery_id, 'pairs' FROM pair_feed
    UNION SELECT delivery_id, NULL FROM code_feed
), counted AS (
    SELECT id AS delivery_id,
           (SELECT coalesce(sum(violations), 0) FROM check_required_values WHERE delivery_id = id)::BIGINT AS null_values,
           (SELECT coalesce(sum(violations), 0) FROM check_primary_keys WHERE delivery_id = id)::BIGINT AS duplicate_keys,
           (SELECT count(*) FROM check_foreign_keys WHERE delivery_id = id) AS missing_ids,
           (SELECT count(*) FROM check_table_constraints WHERE delivery_id = id) AS broken_constraints,
           empty_files
    FROM (SELECT delivery_id AS id, (3 - count(file))::INT AS empty_files FROM files GROUP BY ALL)
)
SELECT *, null_values + duplicate_keys + missing_ids + broken_constraints = 0 AS accepted FROM counted
