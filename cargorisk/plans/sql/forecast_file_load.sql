-- uses: check_forecast_files, resolve_location
SELECT DISTINCT ON (location_id, forecast_date) location_id, forecast_date, file_id,
       weather_code_id, temp_max_f, temp_min_f, humidity_avg_pct, precipitation_prob_pct
FROM read_forecast_csv
JOIN check_forecast_files USING (file_id)
JOIN resolve_location USING (file_id)
JOIN csv_files USING (file_id)
ANTI JOIN daily_forecasts USING (location_id, forecast_date)
WHERE passed AND matches > 0
ORDER BY saved_at, file_id
