-- The stored history twice: under the stored limits, and under the merged ones.
-- uses: stored_exposures, upsert_cargo_types
SELECT *, 'old' AS limits FROM stored_exposures
UNION ALL
SELECT stored.* REPLACE (merged.temp_max_f AS temp_limit, merged.humidity_max_pct AS humidity_limit), 'new'
FROM stored_exposures AS stored JOIN upsert_cargo_types AS merged USING (cargo_type_id)
