-- uses: newest_exposures as exposures, rated
SELECT warehouse_id, payload_id, fetched_at, count(*) AS assessments,
       count(*) FILTER (risk_score >= 3) AS elevated, arg_max(risk_level, risk_score) AS worst_level,
       min(forecast_date) FILTER (risk_score >= 3) AS first_elevated_date
FROM rated
GROUP BY ALL
