-- uses: stored_pairs
WITH links(table_name, column_name) AS (VALUES
    ('daily_forecasts', 'location_id'), ('daily_forecasts', 'weather_code_id'), ('warehouses', 'location_id'),
    ('warehouse_cargo', 'warehouse_id'), ('warehouse_cargo', 'cargo_type_id')
), children(table_name, column_name, id) AS (
    SELECT 'daily_forecasts', 'location_id', location_id FROM daily_forecasts
    UNION ALL SELECT 'daily_forecasts', 'weather_code_id', weather_code_id FROM daily_forecasts
    UNION ALL SELECT 'warehouses', 'location_id', location_id FROM warehouses
    UNION ALL SELECT 'warehouse_cargo', 'warehouse_id', warehouse_id FROM stored_pairs
    UNION ALL SELECT 'warehouse_cargo', 'cargo_type_id', cargo_type_id FROM stored_pairs
), parents(column_name, id) AS (
    SELECT 'location_id', location_id FROM locations
    UNION ALL SELECT 'weather_code_id', weather_code_id FROM weather_codes
    UNION ALL SELECT 'warehouse_id', warehouse_id FROM warehouses
    UNION ALL SELECT 'cargo_type_id', cargo_type_id FROM cargo_types
), findings AS (
    SELECT *, if(id IS NULL, 'null', 'filled') AS kind FROM children
    UNION ALL SELECT *, 'dangling' FROM children ANTI JOIN parents USING (column_name, id) WHERE id IS NOT NULL
    UNION ALL SELECT table_name, column_name, id, 'unused'
    FROM links JOIN parents USING (column_name) ANTI JOIN children USING (table_name, column_name, id)
)
SELECT table_name, column_name,
       count(*) FILTER (kind IN ('null', 'filled')) AS row_count,
       count(*) FILTER (kind = 'null') AS null_references,
       count(*) FILTER (kind = 'dangling') AS dangling_rows,
       count(DISTINCT id) FILTER (kind = 'dangling') AS dangling_ids,
       count(*) FILTER (kind = 'unused') AS unused_parents,
       dangling_rows = 0 AS passed
FROM links LEFT JOIN findings USING (table_name, column_name)
GROUP BY table_name, column_name
