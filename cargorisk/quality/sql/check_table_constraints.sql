WITH checks AS (
    SELECT 'warehouse_feed' AS table_name, line_id, delivery_id, unnest([
        if(length(warehouse_name) > 255, ['warehouse_name', 'too_long'], NULL),
        if(length(street_address) > 255, ['street_address', 'too_long'], NULL),
        if(location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations),
           ['location_id', 'unknown_reference'], NULL)]) AS broken
    FROM warehouse_feed
    UNION ALL
    SELECT 'cargo_feed', line_id, delivery_id, unnest([
        if(length(cargo_name) > 255, ['cargo_name', 'too_long'], NULL),
        if(length(regulatory_body) > 100, ['regulatory_body', 'too_long'], NULL),
        if(abs(temp_min_f) >= 1000, ['temp_min_f', 'out_of_range'], NULL),
        if(abs(temp_max_f) >= 1000, ['temp_max_f', 'out_of_range'], NULL),
        if(abs(humidity_min_pct) >= 1000, ['humidity_min_pct', 'out_of_range'], NULL),
        if(abs(humidity_max_pct) >= 1000, ['humidity_max_pct', 'out_of_range'], NULL)])
    FROM cargo_feed
    UNION ALL
    SELECT 'code_feed', line_id, delivery_id, unnest([
        if(length(description) > 255, ['description', 'too_long'], NULL),
        if(description IS NULL, ['description', 'not_null'], NULL),
        if(weather_code_id IS NULL, ['weather_code_id', 'not_null'], NULL)])
    FROM code_feed
)
SELECT table_name, line_id, broken[1] AS column_name, delivery_id, broken[2] AS violation
FROM checks WHERE broken IS NOT NULL
