-- uses: all_detail as detail
SELECT warehouse_id, cargo_type_id, forecast_date, warehouse_name, cargo_name, regulatory_body,
       actual_temp, actual_humidity, actual_precip_prob, temp_risk, humidity_risk, precip_risk, risk_level
FROM detail
ORDER BY risk_score DESC
