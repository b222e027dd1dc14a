-- uses: csv_values
SELECT file_id, line_no::INT AS line_no,
       max(TRY_CAST(text AS DATE)) FILTER (
           name = 'forecast_date' AND regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text > '0001'
       ) AS forecast_date,
       (max(TRY_CAST(integer_text AS SMALLINT)) FILTER (name = 'weather_code_id'))::BIGINT AS weather_code_id,
       max(measure) FILTER (name = 'temp_max_f') AS temp_max_f,
       max(measure) FILTER (name = 'temp_min_f') AS temp_min_f,
       max(measure) FILTER (name = 'humidity_avg_pct') AS humidity_avg_pct,
       max(measure) FILTER (name = 'precipitation_prob_pct') AS precipitation_prob_pct
FROM (SELECT *, TRY_CAST(TRY_CAST(decimal_text AS DECIMAL(38,2)) AS DECIMAL(5,2)) AS measure FROM csv_values)
WHERE kind = 'forecast'
GROUP BY file_id, line_no
