-- uses: cargo_page_detail as detail
-- uses: cargo_risk_history, risk_drivers, daily_precipitation, temp_humidity_points, assessment_detail
SELECT panel, forecast_date, warehouse_name, cargo_name, risk_level, risk_score, risk_type, assessments,
       actual_temp, actual_humidity, mean_precip_prob, precip_risk
FROM (
    SELECT 'cargo_risk_history' AS panel, * FROM cargo_risk_history
    UNION ALL BY NAME SELECT 'risk_drivers' AS panel, * FROM risk_drivers
    UNION ALL BY NAME SELECT 'daily_precipitation' AS panel, * FROM daily_precipitation
    UNION ALL BY NAME SELECT 'temp_humidity_points' AS panel, * FROM temp_humidity_points
    UNION ALL BY NAME SELECT 'assessment_detail' AS panel, * FROM assessment_detail
)
