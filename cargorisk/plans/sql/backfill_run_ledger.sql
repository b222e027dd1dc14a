-- uses: accepted_days, holdings
WITH runs AS (
    SELECT timezone('UTC', landed_at)::DATE AS run_date, count(*) AS payloads, count(fault) AS refused
    FROM payload_shapes JOIN payload_gate USING (payload_id) GROUP BY ALL
), offers AS (
    SELECT DISTINCT timezone('UTC', landed_at)::DATE AS offered_on, location_id, forecast_date
    FROM accepted_days
), inserts AS (
    SELECT min(offered_on) AS inserted_on, location_id, forecast_date
    FROM offers ANTI JOIN daily_forecasts USING (location_id, forecast_date) GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM offers WHERE offered_on = run_date) AS days_offered,
           (SELECT count(*) FROM inserts WHERE inserted_on = run_date) AS days_inserted
    FROM runs
)
SELECT *, days_offered - days_inserted AS days_skipped,
       (SELECT count(*) FROM daily_forecasts) + (SELECT count(*) FROM inserts WHERE inserted_on <= run_date)
           AS stored_days,
       (SELECT count(*) FROM inserts JOIN holdings USING (location_id) WHERE inserted_on = run_date)
           AS assessments_added
FROM counted
