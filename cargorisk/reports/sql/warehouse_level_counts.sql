-- uses: all_detail as detail, vw_warehouse_summary
SELECT warehouse_name, unnest(['Low', 'Moderate', 'High', 'Very High']) AS risk_level,
       unnest([low_count, moderate_count, high_count, very_high_count]) AS assessments
FROM vw_warehouse_summary
WHERE forecast_date = (SELECT max(forecast_date) FROM detail)
