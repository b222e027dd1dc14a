-- The stored assessments whose warehouse, cargo type, forecast and weather code are all known.
-- uses: stored_scores
SELECT risk_id, warehouse_id, cargo_type_id, stored.forecast_date, day.location_id,
       warehouse_name, street_address, cargo_name, regulatory_body,
       cargo.temp_max_f AS cargo_temp_threshold, humidity_max_pct AS cargo_humidity_threshold,
       day.temp_max_f AS actual_temp, humidity_avg_pct AS actual_humidity,
       precipitation_prob_pct AS actual_precip_prob,
       temp_risk, humidity_risk, precip_risk, risk_level, recommended_action,
       description AS weather_description, icon AS weather_icon, category AS weather_category,
       risk_score
FROM stored_scores AS stored
JOIN daily_forecasts AS day USING (forecast_id)
JOIN weather_codes USING (weather_code_id)
JOIN warehouses USING (warehouse_id)
JOIN cargo_types AS cargo USING (cargo_type_id)
