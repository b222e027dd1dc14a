-- The level counts of the stored assessments, per day and name of a known warehouse.
-- uses: stored_scores
SELECT forecast_date, warehouse_name,
       count(*) FILTER (risk_score = 4) AS very_high_count, count(*) FILTER (risk_score = 3) AS high_count,
       count(*) FILTER (risk_score = 2) AS moderate_count, count(*) FILTER (risk_score = 1) AS low_count
FROM stored_scores JOIN warehouses USING (warehouse_id)
GROUP BY ALL
