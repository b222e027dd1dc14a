-- uses: accepted_days
SELECT DISTINCT ON (location_id, forecast_date) location_id, forecast_date, payload_id,
       weather_code_id, temp_max_f, temp_min_f, humidity_avg_pct, precipitation_prob_pct
FROM accepted_days
ORDER BY fetched_at, payload_id
