-- uses: all_detail, vw_executive_kpis
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (
    SELECT 'forecast_date', strftime(forecast_date, '%Y-%m-%d') FROM vw_executive_kpis
    UNION SELECT 'warehouse_name', warehouse_name FROM all_detail
    UNION SELECT 'cargo_name', cargo_name FROM all_detail
    UNION SELECT 'regulatory_body', regulatory_body FROM all_detail
) AS choices(dimension, value)
WHERE value IS NOT NULL
