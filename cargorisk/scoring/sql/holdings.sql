-- Each stored pair with its warehouse and the limits of its cargo type.
-- uses: stored_pairs
SELECT warehouse_id, cargo_type_id, location_id, warehouse_name, street_address,
       cargo_name, regulatory_body,
       temp_max_f AS temp_limit, humidity_max_pct AS humidity_limit,
       temp_min_f AS temp_floor, humidity_min_pct AS humidity_floor
FROM stored_pairs JOIN warehouses USING (warehouse_id) JOIN cargo_types USING (cargo_type_id)
