-- The four levels for each row of "exposures", which the statement that uses this one defines
-- first: forecast measures beside a temp_limit and a humidity_limit.
-- uses: levels, bands
SELECT exposures.*,
       coalesce(temp.level, 'Unknown') AS temp_risk,
       coalesce(humidity.level, 'Unknown') AS humidity_risk,
       coalesce(precip.level, 'Unknown') AS precip_risk,
       overall.level AS risk_level, overall.score AS risk_score,
       overall.action AS recommended_action
FROM exposures
LEFT JOIN bands AS temp
    ON temp_max_f - temp_limit > temp.excess_above AND temp_max_f - temp_limit <= temp.excess_to
LEFT JOIN bands AS humidity
    ON humidity_avg_pct - humidity_limit > humidity.excess_above
    AND humidity_avg_pct - humidity_limit <= humidity.excess_to
LEFT JOIN bands AS precip
    ON precipitation_prob_pct >= precip.precip_from AND precipitation_prob_pct < precip.precip_below
JOIN levels AS overall ON overall.score = greatest(temp.score, humidity.score, 0)
