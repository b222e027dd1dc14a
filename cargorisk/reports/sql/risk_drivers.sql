-- uses: latest_detail
SELECT cargo_name, risk_type, count(*) AS assessments
FROM (
    SELECT cargo_name, 'Temp Risk' AS risk_type, temp_risk AS level FROM latest_detail
    UNION ALL SELECT cargo_name, 'Humidity Risk', humidity_risk FROM latest_detail
)
WHERE cargo_name IS NOT NULL AND level IN ('High', 'Very High')
GROUP BY ALL
