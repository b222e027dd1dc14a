-- uses: day_to_day
SELECT warehouse_id, cargo_type_id, forecast_date, previous_level, risk_level,
       CASE WHEN humidity_risk <> risk_level THEN 'temperature'
            WHEN temp_risk <> risk_level THEN 'humidity'
            ELSE 'both' END AS driver
FROM day_to_day
WHERE risk_level IN ('High', 'Very High') AND previous_level IN ('Low', 'Moderate')
