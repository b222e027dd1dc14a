SELECT DISTINCT ON (warehouse_id) warehouse_id, warehouse_name, street_address, location_id, line_id
FROM (
    SELECT * FROM warehouses
    UNION ALL BY NAME
    SELECT * FROM warehouse_feed
    WHERE warehouse_id IS NOT NULL AND length(warehouse_name) <= 255
      AND coalesce(length(street_address), 0) <= 255
      AND (location_id IS NULL OR location_id IN (SELECT location_id FROM locations))
)
ORDER BY line_id DESC NULLS LAST
