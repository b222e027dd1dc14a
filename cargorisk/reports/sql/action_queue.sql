-- uses: latest_detail
SELECT warehouse_id, cargo_type_id, warehouse_name, cargo_name, risk_level,
       temp_risk, humidity_risk, precip_risk, recommended_action
FROM latest_detail WHERE risk_score >= 2
ORDER BY risk_score DESC
