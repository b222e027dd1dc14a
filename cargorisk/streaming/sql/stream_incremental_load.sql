-- uses: arrival_exposures as exposures, rated
SELECT warehouse_id, cargo_type_id, forecast_date, location_id, payload_id,
       temp_risk, humidity_risk, precip_risk, risk_level
FROM rated
