-- uses: all_detail as detail
SELECT forecast_date, avg(actual_precip_prob) AS mean_precip_prob,
       first(precip_risk ORDER BY frequency DESC, precip_risk) AS precip_risk
FROM (SELECT *, count(*) OVER (PARTITION BY forecast_date, precip_risk) AS frequency FROM detail)
GROUP BY forecast_date
