-- The first arrivals, beside each stored pair at their location.
-- uses: first_arrivals, holdings
SELECT * FROM first_arrivals JOIN holdings USING (location_id)
