-- Each assessment beside the level of the same pair on the calendar day before.
-- uses: assessed
SELECT DISTINCT today.*, yesterday.risk_level AS previous_level
FROM assessed AS today JOIN assessed AS yesterday USING (warehouse_id, cargo_type_id)
WHERE yesterday.forecast_date + 1 = today.forecast_date
