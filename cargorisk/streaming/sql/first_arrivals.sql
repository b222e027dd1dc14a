-- Each day that the history lacks, from the first accepted payload to land with it.
-- uses: accepted_days
SELECT DISTINCT ON (location_id, forecast_date) *
FROM accepted_days ANTI JOIN daily_forecasts USING (location_id, forecast_date)
ORDER BY landed_at, payload_id
