-- uses: batch_exposures as exposures, rated
SELECT warehouse_id, cargo_type_id, forecast_date, location_id,
       temp_risk, humidity_risk, precip_risk, risk_level, recommended_action
FROM rated
