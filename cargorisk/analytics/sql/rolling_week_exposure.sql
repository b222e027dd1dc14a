-- uses: assessed
SELECT day.warehouse_id, day.forecast_date, count(DISTINCT past.forecast_date) AS days,
       count(*) AS assessments, count(*) FILTER (risk_score >= 3) AS elevated,
       coalesce(sum(temp_max_f - temp_limit) FILTER (temp_max_f > temp_limit), 0)::DECIMAL(18,2)
           AS excess_degree_days
FROM (SELECT DISTINCT warehouse_id, forecast_date FROM assessed) AS day
JOIN assessed AS past
    ON past.warehouse_id = day.warehouse_id AND day.forecast_date - past.forecast_date BETWEEN 0 AND 6
GROUP BY ALL
