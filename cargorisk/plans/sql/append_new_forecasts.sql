-- Without forecast_id, which may be any unique number for a new day.
-- uses: forecast_ingest
SELECT * EXCLUDE (payload_id), true AS is_new
FROM forecast_ingest ANTI JOIN daily_forecasts USING (location_id, forecast_date)
UNION ALL BY NAME
SELECT * EXCLUDE (forecast_id), false AS is_new FROM daily_forecasts
