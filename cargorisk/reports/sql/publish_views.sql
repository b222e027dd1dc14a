-- uses: vw_daily_forecast, vw_risk_assessments, vw_warehouse_summary, vw_executive_kpis
SELECT view_name, forecast_date, count(*) AS row_count
FROM (
    SELECT 'vw_daily_forecast' AS view_name, forecast_date FROM vw_daily_forecast
    UNION ALL SELECT 'vw_risk_assessments', forecast_date FROM vw_risk_assessments
    UNION ALL SELECT 'vw_warehouse_summary', forecast_date FROM vw_warehouse_summary
    UNION ALL SELECT 'vw_executive_kpis', forecast_date FROM vw_executive_kpis
)
GROUP BY ALL
