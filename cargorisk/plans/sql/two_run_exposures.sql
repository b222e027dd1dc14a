-- What two scoring runs rate: the early history as stored, then the rest as delivered.
-- uses: stored_exposures, delivered_holdings
WITH first_run AS (SELECT * FROM stored_exposures WHERE forecast_date < '2024-09-01')
SELECT *, 1 AS run_no FROM first_run
UNION ALL BY NAME
SELECT *, 2 AS run_no
FROM daily_forecasts JOIN delivered_holdings USING (location_id)
ANTI JOIN first_run USING (warehouse_id, cargo_type_id, forecast_date)
WHERE forecast_id NOT IN (SELECT forecast_id FROM first_run)
