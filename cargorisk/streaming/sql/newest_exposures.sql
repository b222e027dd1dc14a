-- The days of each location's newest accepted payload, beside each stored pair there.
-- uses: accepted_days, holdings
SELECT * FROM (
    SELECT * FROM accepted_days
    QUALIFY rank() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) = 1
) JOIN holdings USING (location_id)
