-- uses: normalize_forecast
SELECT payload_id, forecast_date, 'temperature_range' AS check_name,
       location_id, temp_max_f, temp_min_f, humidity_avg_pct
FROM normalize_forecast
WHERE temp_max_f NOT BETWEEN -30 AND 130 OR temp_min_f NOT BETWEEN -30 AND 130
UNION ALL
SELECT payload_id, forecast_date, 'humidity_range', location_id, temp_max_f, temp_min_f, humidity_avg_pct
FROM normalize_forecast
WHERE humidity_avg_pct NOT BETWEEN 0 AND 100
