-- uses: all_detail as detail, vw_executive_kpis as kpis
SELECT level AS risk_level, 5 - score AS position, forecast_date,
       count(*) FILTER (risk_score = score) AS assessments
FROM (SELECT forecast_date, risk_score, unnest([0, 1, 2, 3, 4]) AS score FROM detail)
JOIN levels USING (score)
WHERE forecast_date = (SELECT max(forecast_date) FROM kpis)
GROUP BY ALL
