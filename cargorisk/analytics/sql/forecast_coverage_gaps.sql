-- uses: holdings
WITH expected AS (
    SELECT location_id, last_date,
           first_date + unnest(generate_series(0, last_date - first_date))::INT AS forecast_date
    FROM (
        SELECT location_id, min(forecast_date) AS first_date, max(max(forecast_date)) OVER () AS last_date
        FROM daily_forecasts GROUP BY location_id
    )
), missing AS (
    SELECT *, forecast_date - (row_number() OVER (PARTITION BY location_id ORDER BY forecast_date))::INT AS run
    FROM expected ANTI JOIN daily_forecasts USING (location_id, forecast_date)
), gaps AS (
    SELECT location_id, min(forecast_date) AS gap_start, max(forecast_date) AS gap_end, count(*) AS days,
           bool_or(forecast_date = last_date) AS open_ended
    FROM missing GROUP BY location_id, run
)
SELECT *, days * (SELECT count(*) FROM holdings WHERE location_id = gaps.location_id) AS missed_assessments
FROM gaps
