-- The batch's days with their stored measures, beside the delivered pairs.
-- uses: append_new_forecasts, delivered_holdings
SELECT * FROM append_new_forecasts
JOIN delivered_holdings USING (location_id)
SEMI JOIN forecast_ingest USING (location_id, forecast_date)
