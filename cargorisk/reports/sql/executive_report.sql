-- uses: executive_page_kpis as kpis, executive_page_detail as detail
-- uses: headline_kpis, risk_timeline, risk_distribution, weather_risk_strip
SELECT panel, location_id, forecast_date, risk_level, assessments, worst_level, elevated_pct, max_temp_text
FROM (
    SELECT 'headline_kpis' AS panel, * FROM headline_kpis
    UNION ALL BY NAME SELECT 'risk_timeline' AS panel, * FROM risk_timeline
    UNION ALL BY NAME SELECT 'risk_distribution' AS panel, * FROM risk_distribution
    UNION ALL BY NAME SELECT 'weather_risk_strip' AS panel, * FROM weather_risk_strip
)
