-- uses: latest_detail
SELECT DISTINCT ON (warehouse_name, cargo_name) warehouse_name, cargo_name, risk_level, risk_score
FROM latest_detail
WHERE warehouse_name IS NOT NULL AND cargo_name IS NOT NULL
ORDER BY warehouse_id, cargo_type_id, risk_id
