-- uses: first_and_last_exposures as exposures, rated
SELECT warehouse_id, cargo_type_id, forecast_date, early.risk_level AS first_level,
       late.risk_level AS latest_level, late.payload_id AS latest_payload_id,
       late.risk_score > early.risk_score AS understated
FROM rated AS early
JOIN (SELECT DISTINCT * FROM rated) AS late USING (warehouse_id, cargo_type_id, forecast_date)
WHERE early.is_first AND late.is_last AND early.risk_level <> late.risk_level
