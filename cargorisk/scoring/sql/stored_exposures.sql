-- Each stored forecast day beside each pair at its location.
-- uses: holdings
SELECT * FROM daily_forecasts JOIN holdings USING (location_id)
