-- uses: stored_scores as assessed, stored_detail as all_detail, stored_summary as vw_warehouse_summary
-- uses apart: executive_report, warehouse_report, cargo_report, filter_domains, detail_page
SELECT report, panel, location_id, forecast_date, warehouse_id, cargo_type_id, warehouse_name, cargo_name,
       risk_level, risk_score, risk_type, assessments, worst_level, elevated_pct, max_temp_text,
       actual_temp, actual_humidity, cargo_temp_threshold, mean_precip_prob, precip_risk,
       dimension, value, position, total_rows
FROM (
    SELECT 'executive_report' AS report, * FROM executive_report
    UNION ALL BY NAME SELECT 'warehouse_report' AS report, * FROM warehouse_report
    UNION ALL BY NAME SELECT 'cargo_report' AS report, * FROM cargo_report
    UNION ALL BY NAME SELECT 'filter_domains' AS report, * FROM filter_domains
    UNION ALL BY NAME SELECT 'detail_page' AS report, * FROM detail_page
)
