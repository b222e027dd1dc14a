-- uses: all_detail as detail
SELECT forecast_date, cargo_name, max(risk_score) AS risk_score
FROM detail WHERE cargo_name IS NOT NULL
GROUP BY ALL
