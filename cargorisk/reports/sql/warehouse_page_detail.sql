-- The detail under the warehouse page's default filters.
-- uses: all_detail
SELECT * FROM all_detail WHERE risk_level IN ('Low', 'Moderate', 'High')
