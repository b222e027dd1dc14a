-- uses: vw_executive_kpis as kpis
SELECT forecast_date, risk_level, sum(count)::BIGINT AS assessments
FROM (
    SELECT forecast_date, unnest(['Low', 'Moderate', 'High', 'Very High']) AS risk_level,
           unnest([low_count, moderate_count, high_count, very_high_count]) AS count
    FROM kpis
)
GROUP BY ALL
