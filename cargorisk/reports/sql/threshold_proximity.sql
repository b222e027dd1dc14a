-- uses: latest_detail
SELECT DISTINCT cargo_name, actual_temp, cargo_temp_threshold FROM latest_detail
