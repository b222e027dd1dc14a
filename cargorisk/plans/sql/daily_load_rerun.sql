-- uses: daily_load, upsert_weather_codes
WITH first_run AS (
    SELECT (SELECT count(*) FROM forecast_ingest) AS days,
           (SELECT count(*) FROM append_new_forecasts WHERE is_new) AS inserted,
           (SELECT count(DISTINCT weather_code_id)
            FROM forecast_ingest ANTI JOIN upsert_weather_codes USING (weather_code_id)) AS placeholders,
           (SELECT count(*) FROM daily_load) AS assessments
)
SELECT run_no,
       (SELECT count(*) FROM payload_gate WHERE accepted) AS payloads_accepted,
       (SELECT count(*) FROM payload_gate WHERE NOT accepted) AS payloads_refused,
       (SELECT count(*) FROM delivery_gate WHERE NOT accepted) AS deliveries_refused,
       (SELECT count(*) FROM expand_series JOIN payload_gate USING (payload_id) WHERE accepted) - days
           AS duplicates_removed,
       days - inserted AS days_skipped, inserted AS forecasts_inserted,
       placeholders AS placeholders_added, assessments AS assessments_added
FROM (SELECT 1 AS run_no, * FROM first_run UNION ALL SELECT 2, days, 0, 0, 0 FROM first_run)
