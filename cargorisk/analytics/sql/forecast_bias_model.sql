-- uses: accepted_days
WITH latest AS (
    SELECT DISTINCT ON (location_id, forecast_date, lead_days) *
    FROM accepted_days WHERE temp_warnings = 0
    ORDER BY fetched_at DESC, payload_id DESC
), pairs AS (
    SELECT ahead.lead_days, ahead.temp_max_f::DOUBLE AS x, same_day.temp_max_f::DOUBLE AS y
    FROM latest AS ahead JOIN latest AS same_day USING (location_id, forecast_date)
    WHERE ahead.lead_days BETWEEN 1 AND 6 AND same_day.lead_days = 0
), lines AS (
    SELECT lead_days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(DISTINCT x) > 1
)
SELECT lead_days, count(*) AS examples, slope, intercept, sqrt(avg((y - x) ^ 2)) AS rmse_raw,
       sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse_fitted
FROM pairs LEFT JOIN lines USING (lead_days)
GROUP BY ALL
