-- The delivered pairs with their merged locations and limits.
-- uses: delivered_pairs, upsert_warehouses, upsert_cargo_types
SELECT warehouse_id, cargo_type_id, location_id,
       temp_max_f AS temp_limit, humidity_max_pct AS humidity_limit
FROM delivered_pairs
JOIN upsert_warehouses USING (warehouse_id)
JOIN upsert_cargo_types USING (cargo_type_id)
