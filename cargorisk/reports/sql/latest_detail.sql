-- uses: all_detail as detail
SELECT * FROM detail WHERE forecast_date = (SELECT max(forecast_date) FROM detail)
