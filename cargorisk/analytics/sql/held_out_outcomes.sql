-- The examples that the risk model predicts, with their first and their final outcome.
-- uses: first_and_last_exposures as exposures, rated
SELECT location_id, cargo_type_id, forecast_date,
       bool_or(is_first AND risk_score >= 3) AS first_elevated,
       bool_or(is_last AND risk_score >= 3) AS final_elevated
FROM rated
WHERE is_first <> is_last AND forecast_date >= '2024-11-11'
GROUP BY ALL
