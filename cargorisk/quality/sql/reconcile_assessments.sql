-- uses: assessed
SELECT warehouse_id, cargo_type_id, forecast_date, CASE
           WHEN copies > 1 THEN 'duplicate'
           WHEN copies IS NULL THEN 'missing'
           WHEN dangles THEN 'orphan'
           WHEN today.forecast_id IS NULL THEN 'unexpected'
           WHEN today.forecast_id <> earlier.forecast_id THEN 'other_forecast'
           WHEN [today.temp_risk, today.humidity_risk, today.precip_risk, today.risk_level]
               <> [earlier.temp_risk, earlier.humidity_risk, earlier.precip_risk, earlier.risk_level] THEN 'outdated'
       END AS finding,
       coalesce(copies, 0) AS stored_rows, risk_id,
       earlier.risk_level AS stored_level, today.risk_level AS current_level
FROM (
    SELECT *, count(*) OVER combination AS copies,
           warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
           OR cargo_type_id NOT IN (SELECT cargo_type_id FROM cargo_types)
           OR forecast_id NOT IN (SELECT forecast_id FROM daily_forecasts) AS dangles
    FROM stored_assessments
    WINDOW combination AS (PARTITION BY warehouse_id, cargo_type_id, forecast_date)
    QUALIFY risk_id = min(risk_id) OVER combination
) AS earlier
FULL JOIN assessed AS today USING (warehouse_id, cargo_type_id, forecast_date)
WHERE finding IS NOT NULL
