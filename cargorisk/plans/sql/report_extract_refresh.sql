-- uses: extended_exposures as exposures, vw_warehouse_summary
SELECT * EXCLUDE (worst_risk_level, worst_level_by_score),
       forecast_date IN (SELECT forecast_date FROM exposures WHERE is_new) AS refreshed
FROM vw_warehouse_summary
