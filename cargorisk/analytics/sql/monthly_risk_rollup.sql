-- uses: assessed
SELECT (3 - grouping(month_start) - grouping(state) - grouping(regulatory_body))::INT AS depth,
       month_start, state, regulatory_body, count(*) AS assessments,
       count(*) FILTER (risk_score >= 3) AS elevated, count(*) FILTER (risk_score = 0) AS unknown_count,
       count(DISTINCT warehouse_id) AS warehouse_count, elevated / assessments AS elevated_share
FROM (SELECT *, date_trunc('month', forecast_date)::DATE AS month_start FROM assessed)
LEFT JOIN locations USING (location_id)
GROUP BY ROLLUP (month_start, state, regulatory_body)
HAVING count(*) > 0
