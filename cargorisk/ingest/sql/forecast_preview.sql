-- uses: forecast_ingest
SELECT * FROM forecast_ingest ORDER BY location_id, forecast_date LIMIT 3
