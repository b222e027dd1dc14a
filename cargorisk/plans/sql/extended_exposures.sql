-- The stored and the appended days, beside the stored pairs.
-- uses: append_new_forecasts, holdings
SELECT * FROM append_new_forecasts JOIN holdings USING (location_id)
