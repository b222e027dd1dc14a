WITH places AS (
    SELECT 'locations' AS source_table, location_id AS id, CASE
        WHEN location_id IS NULL THEN 'not_null'
        WHEN length(city) > 100 OR length(state) > 50 OR length(timezone) > 100 THEN 'too_long'
        END AS fault
    FROM locations
), codes AS (
    SELECT source_table, weather_code_id AS id, CASE
        WHEN weather_code_id IS NULL OR description IS NULL THEN 'not_null'
        WHEN length(description) > 255 OR length(icon) > 10 OR length(category) > 50
            OR length(color_hex) > 7 THEN 'too_long'
        END AS fault
    FROM (SELECT 'weather_codes' AS source_table, * FROM weather_codes
          UNION ALL BY NAME SELECT 'code_feed' AS source_table, * FROM code_feed)
), cargo AS (
    SELECT source_table, cargo_type_id AS id, CASE
        WHEN cargo_type_id IS NULL THEN 'not_null'
        WHEN length(cargo_name) > 255 OR length(regulatory_body) > 100 THEN 'too_long'
        WHEN greatest(abs(temp_min_f), abs(temp_max_f), abs(humidity_min_pct), abs(humidity_max_pct)) >= 1000
            THEN 'out_of_range'
        END AS fault
    FROM (SELECT 'cargo_types' AS source_table, * FROM cargo_types
          UNION ALL BY NAME SELECT 'cargo_feed' AS source_table, * FROM cargo_feed)
), sites AS (
    SELECT source_table, warehouse_id AS id, CASE
        WHEN warehouse_id IS NULL THEN 'not_null'
        WHEN length(warehouse_name) > 255 OR length(street_address) > 255 THEN 'too_long'
        WHEN location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM places WHERE fault IS NULL)
            THEN 'unknown_reference'
        END AS fault
    FROM (SELECT 'warehouses' AS source_table, * FROM warehouses
          UNION ALL BY NAME SELECT 'warehouse_feed' AS source_table, * FROM warehouse_feed)
), pairs AS (
    SELECT source_table, warehouse_id || ' ' || cargo_type_id AS id, CASE
        WHEN warehouse_id IS NULL OR cargo_type_id IS NULL THEN 'not_null'
        WHEN warehouse_id NOT IN (SELECT id FROM sites WHERE fault IS NULL)
            OR cargo_type_id NOT IN (SELECT id FROM cargo WHERE fault IS NULL) THEN 'unknown_reference'
        END AS fault
    FROM (SELECT 'warehouse_cargo' AS source_table, * FROM warehouse_cargo
          UNION ALL BY NAME SELECT 'pair_feed' AS source_table, * FROM pair_feed)
), days AS (
    SELECT 'daily_forecasts' AS source_table, forecast_id AS id, CASE
        WHEN forecast_id IS NULL THEN 'not_null'
        WHEN location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM places WHERE fault IS NULL)
            OR weather_code_id IS NOT NULL AND weather_code_id NOT IN (SELECT id FROM codes WHERE fault IS NULL)
            THEN 'unknown_reference'
        END AS fault
    FROM daily_forecasts
), history AS (
    SELECT 'stored_assessments' AS source_table, risk_id AS id, CASE
        WHEN risk_id IS NULL THEN 'not_null'
        WHEN greatest(length(temp_risk), length(humidity_risk), length(precip_risk), length(risk_level)) > 20
            THEN 'too_long'
        WHEN warehouse_id NOT IN (SELECT id FROM sites WHERE fault IS NULL)
            OR cargo_type_id NOT IN (SELECT id FROM cargo WHERE fault IS NULL)
            OR forecast_id NOT IN (SELECT id FROM days WHERE fault IS NULL) THEN 'unknown_reference'
        END AS fault
    FROM stored_assessments
), judged AS (
    SELECT 'pairs' AS target, * FROM pairs
    UNION ALL SELECT 'places', * FROM places UNION ALL SELECT 'codes', * FROM codes
    UNION ALL SELECT 'cargo', * FROM cargo UNION ALL SELECT 'sites', * FROM sites
    UNION ALL SELECT 'days', * FROM days UNION ALL SELECT 'history', * FROM history
)
SELECT source_table, coalesce(fault, 'accepted') AS outcome, count(*) AS row_count, stored_rows
FROM judged
JOIN (SELECT target, count(DISTINCT id) FILTER (fault IS NULL) AS stored_rows FROM judged GROUP BY ALL)
    USING (target)
GROUP BY ALL
