-- uses: all_detail
SELECT row_number() OVER (
           ORDER BY actual_humidity DESC NULLS LAST, warehouse_id, cargo_type_id, forecast_date, risk_id) AS position,
       warehouse_id, cargo_type_id, forecast_date, warehouse_name, cargo_name,
       actual_temp, actual_humidity, risk_level, count(*) OVER () AS total_rows
FROM all_detail
WHERE actual_temp > 70 AND regulatory_body LIKE '%Board%'
QUALIFY position BETWEEN 31 AND 45
