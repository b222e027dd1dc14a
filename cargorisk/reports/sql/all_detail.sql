-- The assessments whose weather code is listed, with their overall score and as yet no id.
-- uses: assessed
SELECT warehouse_id, cargo_type_id, forecast_date, location_id, warehouse_name, street_address,
       cargo_name, regulatory_body, temp_limit AS cargo_temp_threshold,
       humidity_limit AS cargo_humidity_threshold, temp_max_f AS actual_temp,
       humidity_avg_pct AS actual_humidity, precipitation_prob_pct AS actual_precip_prob,
       temp_risk, humidity_risk, precip_risk, risk_level, recommended_action,
       description AS weather_description, icon AS weather_icon, category AS weather_category,
       risk_score, NULL AS risk_id
FROM assessed JOIN weather_codes USING (weather_code_id)
