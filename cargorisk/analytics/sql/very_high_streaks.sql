-- uses: assessed
WITH severe AS (
    SELECT warehouse_id, cargo_type_id, forecast_date,
           forecast_date - (row_number() OVER (PARTITION BY warehouse_id, cargo_type_id ORDER BY forecast_date))::INT
               AS run
    FROM (SELECT DISTINCT * FROM assessed) WHERE risk_level = 'Very High'
), ends AS (SELECT warehouse_id, cargo_type_id, max(forecast_date) AS last_date FROM assessed GROUP BY ALL)
SELECT warehouse_id, cargo_type_id, min(forecast_date) AS start_date, max(forecast_date) AS end_date,
       count(*) AS days, max(forecast_date) = last_date AS ongoing
FROM severe JOIN ends USING (warehouse_id, cargo_type_id)
GROUP BY warehouse_id, cargo_type_id, run, last_date
HAVING count(*) >= 7
