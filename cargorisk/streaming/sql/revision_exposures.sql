-- Every version of every accepted day, beside each cargo type held at its location.
-- uses: accepted_days, holdings
SELECT * FROM accepted_days
JOIN (
    SELECT location_id, cargo_type_id, temp_limit, humidity_limit, count(*) AS warehouse_count
    FROM holdings GROUP BY ALL
) USING (location_id)
