-- uses: all_detail as detail, vw_executive_kpis as kpis
SELECT location_id, forecast_date, kpis.weather_icon, kpis.weather_description,
       coalesce(printf('%.1f', temp_max_f::DOUBLE), 'N/A') AS max_temp_text,
       coalesce(printf('%.0f', humidity_avg_pct::DOUBLE), 'N/A') AS humidity_text,
       coalesce(printf('%.0f', precipitation_prob_pct::DOUBLE), 'N/A') AS precip_text,
       coalesce(arg_max(risk_level, risk_score), 'Low') AS risk_level
FROM kpis LEFT JOIN detail USING (location_id, forecast_date)
GROUP BY ALL
