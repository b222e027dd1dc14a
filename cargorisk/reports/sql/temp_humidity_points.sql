-- uses: latest_detail
SELECT DISTINCT cargo_name, actual_temp, actual_humidity, risk_level, risk_score FROM latest_detail
