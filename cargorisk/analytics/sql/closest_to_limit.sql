-- uses: assessed
SELECT cargo_type_id,
       (row_number() OVER (PARTITION BY cargo_type_id ORDER BY temp_limit - temp_max_f, warehouse_id))::INT
           AS position,
       warehouse_id, temp_limit - temp_max_f AS margin_f, humidity_risk
FROM assessed
WHERE temp_risk = 'Low' AND forecast_date = (SELECT max(forecast_date) FROM assessed)
QUALIFY position <= 10
