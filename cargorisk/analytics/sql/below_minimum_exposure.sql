-- uses: assessed
SELECT warehouse_id, cargo_type_id, count(*) FILTER (cold) AS cold_days, count(*) FILTER (dry) AS dry_days,
       count(*) FILTER (risk_level = 'Low') AS rated_low_days,
       max(temp_floor - temp_min_f) FILTER (cold) AS worst_shortfall_f
FROM (SELECT *, temp_min_f < temp_floor AS cold, humidity_avg_pct < humidity_floor AS dry FROM assessed)
WHERE cold OR dry
GROUP BY ALL
