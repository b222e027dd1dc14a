-- The days of every accepted payload, revisions included.
-- uses: normalize_forecast, payload_gate
SELECT day.*, fetched_at, landed_at, temp_warnings,
       (forecast_date - min(forecast_date) OVER (PARTITION BY payload_id))::INT AS lead_days
FROM normalize_forecast AS day
JOIN payload_gate USING (payload_id)
JOIN payload_shapes USING (payload_id)
WHERE accepted
