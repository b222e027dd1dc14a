-- The detail under the executive page's default filters.
-- uses: all_detail
SELECT * FROM all_detail
WHERE forecast_date BETWEEN '2024-08-01' AND '2024-09-30' AND risk_level IN ('Moderate', 'High')
