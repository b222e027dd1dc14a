-- The first and the last accepted version of each day, beside each stored pair at its location.
-- uses: accepted_days, holdings
SELECT * FROM (
    SELECT *, lag(payload_id) OVER versions IS NULL AS is_first, lead(payload_id) OVER versions IS NULL AS is_last
    FROM accepted_days
    WINDOW versions AS (PARTITION BY location_id, forecast_date ORDER BY fetched_at, payload_id)
    QUALIFY is_first OR is_last
) JOIN holdings USING (location_id)
