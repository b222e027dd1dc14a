-- uses: two_run_exposures as exposures, rated
SELECT warehouse_id, cargo_type_id, forecast_date, forecast_id, run_no, risk_level,
       merged.temp_max_f AS cargo_temp_threshold
FROM rated JOIN upsert_cargo_types AS merged USING (cargo_type_id)
