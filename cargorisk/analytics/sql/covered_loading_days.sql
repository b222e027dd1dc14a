-- uses: assessed
SELECT * EXCLUDE (location_id),
       (SELECT min(later.forecast_date) FROM daily_forecasts AS later
        WHERE later.location_id = wet.location_id AND later.forecast_date > wet.forecast_date
          AND later.precipitation_prob_pct < 40) AS next_dry_date
FROM (
    SELECT location_id, warehouse_id, forecast_date, precipitation_prob_pct,
           count(*) AS assessments, count(*) FILTER (risk_score >= 3) AS elevated
    FROM assessed WHERE precip_risk = 'Very High' GROUP BY ALL
) AS wet
