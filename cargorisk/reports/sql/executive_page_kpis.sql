-- The daily figures under the executive page's default filters.
-- uses: vw_executive_kpis
SELECT * FROM vw_executive_kpis WHERE forecast_date BETWEEN '2024-08-01' AND '2024-09-30'
