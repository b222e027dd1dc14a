-- uses: weather_risk_strip
WITH cards AS (
    SELECT location_id, forecast_date,
           replace(max_temp_text || '°F', 'N/A°F', 'N/A') AS max_temp_text,
           replace(humidity_text || '%', 'N/A%', 'N/A') AS humidity_text,
           replace(precip_text || '%', 'N/A%', 'N/A') AS precip_text,
           coalesce(weather_icon || ' ', '') || weather_description AS weather_text
    FROM weather_risk_strip WHERE forecast_date = (SELECT max(forecast_date) FROM kpis)
), per_day AS (
    SELECT location_id, forecast_date, arg_max(risk_level, risk_score) AS worst_level,
           round_even(count(*) FILTER (risk_score >= 3) / count(*) * 100, 0)::INT AS elevated_pct
    FROM detail GROUP BY ALL
)
SELECT cards.*, coalesce(worst_level, 'N/A') AS worst_level, coalesce(elevated_pct, 0) AS elevated_pct,
       (SELECT count(*) FROM detail WHERE detail.location_id = cards.location_id) AS assessments
FROM cards LEFT JOIN per_day USING (location_id, forecast_date)
