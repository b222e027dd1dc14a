-- uses: forecast_ingest
SELECT *, false AS is_placeholder FROM weather_codes
UNION ALL
SELECT DISTINCT weather_code_id, 'WMO code ' || weather_code_id || ' — description pending review',
       '🌡️', 2::SMALLINT, 'Other', '#808080', true
FROM forecast_ingest ANTI JOIN weather_codes USING (weather_code_id)
