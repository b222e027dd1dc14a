-- Without risk_id, which may be any unique number.
-- uses: assessed
SELECT warehouse_id, cargo_type_id, forecast_id, forecast_date,
       temp_risk, humidity_risk, precip_risk, risk_level, recommended_action
FROM assessed
