-- The detail under the cargo page's default filters.
-- uses: all_detail
SELECT * FROM all_detail
WHERE regulatory_body IN ('Orvane Food Board', 'Telmar Medicines Council')
  AND risk_level IN ('Moderate', 'High', 'Very High')
