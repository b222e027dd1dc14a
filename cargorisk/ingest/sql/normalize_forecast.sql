-- uses: expand_series
SELECT payload_id, local_time::DATE AS forecast_date, location_id,
       TRY_CAST(trunc(weather_code) AS SMALLINT)::BIGINT AS weather_code_id,
       TRY_CAST(round_even(temperature_2m_max * 100, 0) / 100 AS DECIMAL(5,2)) AS temp_max_f,
       TRY_CAST(round_even(temperature_2m_min * 100, 0) / 100 AS DECIMAL(5,2)) AS temp_min_f,
       TRY_CAST(round_even(relative_humidity_2m_mean * 100, 0) / 100 AS DECIMAL(5,2)) AS humidity_avg_pct,
       TRY_CAST(round_even(precipitation_probability_mean * 100, 0) / 100 AS DECIMAL(5,2))
           AS precipitation_prob_pct
FROM expand_series
QUALIFY seq = min(seq) OVER (PARTITION BY payload_id, local_time::DATE)
