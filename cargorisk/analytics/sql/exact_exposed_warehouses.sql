-- The true counts that the estimates of exposed warehouses are held against.
-- uses: assessed
SELECT regulatory_body, period, date_trunc(period, forecast_date)::DATE AS period_start,
       count(*) AS assessments, count(DISTINCT warehouse_id) AS warehouse_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM assessed WHERE risk_score >= 3)
GROUP BY ALL
