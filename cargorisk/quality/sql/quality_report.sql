-- uses: payload_gate, delivery_gate, repair_weather_codes
SELECT check_name, subject,
       if(check_name IN ('payload_fault', 'forecast_nulls', 'delivery_fault'), 'critical', 'warning') AS severity,
       coalesce(found, 0)::BIGINT AS violations, coalesce(found, 0) = 0 AS passed
FROM (
    SELECT 'payload_fault', name, (SELECT count(*) FROM payload_gate WHERE fault = name)
    FROM unnest(['no_response', 'bad_axis', 'missing_variable', 'bad_length', 'missing_value',
                 'unknown_location']) AS faults(name)
    UNION ALL SELECT 'forecast_nulls', 'weather_code_id', count(*) - count(weather_code_id) FROM normalize_forecast
    UNION ALL SELECT 'forecast_nulls', 'temp_max_f', count(*) - count(temp_max_f) FROM normalize_forecast
    UNION ALL SELECT 'forecast_nulls', 'temp_min_f', count(*) - count(temp_min_f) FROM normalize_forecast
    UNION ALL SELECT 'forecast_nulls', 'humidity_avg_pct', count(*) - count(humidity_avg_pct) FROM normalize_forecast
    UNION ALL SELECT 'forecast_nulls', 'precipitation_prob_pct', count(*) - count(precipitation_prob_pct) FROM normalize_forecast
    UNION ALL SELECT 'delivery_fault', 'null_values', sum(null_values) FROM delivery_gate
    UNION ALL SELECT 'delivery_fault', 'duplicate_keys', sum(duplicate_keys) FROM delivery_gate
    UNION ALL SELECT 'delivery_fault', 'missing_ids', sum(missing_ids) FROM delivery_gate
    UNION ALL SELECT 'delivery_fault', 'broken_constraints', sum(broken_constraints) FROM delivery_gate
    UNION ALL SELECT 'payload_warning', 'temp_warnings', sum(temp_warnings) FROM payload_gate
    UNION ALL SELECT 'payload_warning', 'humidity_warnings', sum(humidity_warnings) FROM payload_gate
    UNION ALL SELECT 'payload_warning', 'horizon_warning', sum(horizon_warning::INT) FROM payload_gate
    UNION ALL SELECT 'delivery_warning', 'empty_files', sum(empty_files) FROM delivery_gate
    UNION ALL SELECT 'unlisted_codes', 'weather_code_id', count(*) FROM repair_weather_codes WHERE is_placeholder
) AS checks(check_name, subject, found)
