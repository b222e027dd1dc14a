-- uses: normalize_forecast
WITH counted AS (
    SELECT payload_id, payload.location_id, shape_fault, count(forecast_date) AS days,
           5 * count(forecast_date) - count(weather_code_id) - count(temp_max_f) - count(temp_min_f)
               - count(humidity_avg_pct) - count(precipitation_prob_pct) AS null_values,
           count(*) FILTER (temp_max_f NOT BETWEEN -30 AND 130 OR temp_min_f NOT BETWEEN -30 AND 130)
               AS temp_warnings,
           count(*) FILTER (humidity_avg_pct NOT BETWEEN 0 AND 100) AS humidity_warnings
    FROM payload_shapes AS payload LEFT JOIN normalize_forecast USING (payload_id)
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(
        shape_fault,
        if(null_values > 0, 'missing_value', NULL),
        if(location_id IN (SELECT location_id FROM locations), NULL, 'unknown_location')) AS fault
    FROM counted
)
SELECT payload_id, fault IS NULL AS accepted, fault, days, null_values, temp_warnings,
       humidity_warnings, days NOT IN (0, 7) AS horizon_warning
FROM judged
