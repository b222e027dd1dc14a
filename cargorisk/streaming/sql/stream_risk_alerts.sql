-- uses: revision_exposures as exposures, rated
SELECT DISTINCT ON (location_id, cargo_type_id, forecast_date) location_id, cargo_type_id, forecast_date,
       payload_id, landed_at, temp_risk, humidity_risk, warehouse_count
FROM rated WHERE risk_level = 'Very High'
ORDER BY landed_at, payload_id
