-- uses: stored_pairs
SELECT pair.warehouse_id, pair.cargo_type_id, location_id, CASE
    WHEN site.warehouse_id IS NULL THEN 'unknown_warehouse'
    WHEN cargo.cargo_type_id IS NULL THEN 'unknown_cargo_type'
    WHEN location_id IS NULL THEN 'no_location'
    WHEN location_id NOT IN (SELECT location_id FROM daily_forecasts) THEN 'no_forecast'
    WHEN temp_max_f IS NULL AND humidity_max_pct IS NULL THEN 'no_limits'
    END AS reason
FROM stored_pairs AS pair
LEFT JOIN warehouses AS site ON site.warehouse_id = pair.warehouse_id
LEFT JOIN cargo_types AS cargo ON cargo.cargo_type_id = pair.cargo_type_id
WHERE reason IS NOT NULL
