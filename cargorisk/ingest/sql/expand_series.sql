-- uses: payload_shapes
WITH unpacked AS (
    SELECT payload_id, location_id, daily.interval_s,
           timezone(CASE WHEN shape_fault IS NULL THEN timezone END, to_timestamp(daily.time_start)) AS start,
           generate_subscripts(daily.weather_code, 1) - 1 AS seq,
           unnest(daily.weather_code) AS code,
           unnest(daily.temperature_2m_max) AS high,
           unnest(daily.temperature_2m_min) AS low,
           unnest(daily.precipitation_probability_mean) AS precip,
           unnest(daily.relative_humidity_2m_mean) AS humidity
    FROM payload_shapes WHERE shape_fault IS NULL
)
SELECT payload_id, seq::INT AS seq, location_id, start + to_seconds(seq * interval_s) AS local_time,
       if(isfinite(code), code, NULL) AS weather_code,
       if(isfinite(high), high, NULL) AS temperature_2m_max,
       if(isfinite(low), low, NULL) AS temperature_2m_min,
       if(isfinite(precip), precip, NULL) AS precipitation_probability_mean,
       if(isfinite(humidity), humidity, NULL) AS relative_humidity_2m_mean
FROM unpacked
