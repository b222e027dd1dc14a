-- uses: old_and_new_exposures as exposures, rated
SELECT cargo_type_id, before.risk_level AS old_level, after.risk_level AS new_level,
       count(*) AS assessments, count(DISTINCT warehouse_id) AS warehouse_count
FROM rated AS before
JOIN (SELECT DISTINCT * FROM rated) AS after USING (warehouse_id, cargo_type_id, forecast_id)
WHERE before.limits = 'old' AND after.limits = 'new' AND before.risk_level <> after.risk_level
GROUP BY ALL
