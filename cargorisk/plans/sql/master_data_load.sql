-- uses: insert_new_pairs, upsert_warehouses, upsert_cargo_types
SELECT warehouse_id, cargo_type_id, warehouse_name, location_id,
       cargo_name, temp_max_f, humidity_max_pct, regulatory_body
FROM insert_new_pairs
JOIN upsert_warehouses USING (warehouse_id)
JOIN upsert_cargo_types USING (cargo_type_id)
