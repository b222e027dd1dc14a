-- Each distinct payload with the first fault in its shape, if any.
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory' AND (
        length(name) <> 3
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
)
SELECT *, CASE
    WHEN daily IS NULL THEN 'no_response'
    WHEN NOT coalesce(daily.time_start BETWEEN 0 AND 4102444800
                      AND daily.time_end > daily.time_start AND daily.time_end <= 4102444800
                      AND daily.interval_s > 0 AND timezone IN (SELECT name FROM zones), false)
        THEN 'bad_axis'
    WHEN list_count(lengths) < 5 THEN 'missing_variable'
    WHEN list_distinct(lengths) <> [ceil((daily.time_end - daily.time_start) / daily.interval_s)]
        THEN 'bad_length'
    END AS shape_fault
FROM (
    SELECT DISTINCT ON (payload_id) *,
           [len(daily.weather_code), len(daily.temperature_2m_max), len(daily.temperature_2m_min),
            len(daily.precipitation_probability_mean), len(daily.relative_humidity_2m_mean)] AS lengths
    FROM forecast_payloads
)
