-- uses: day_to_day
WITH RECURSIVE seen AS (
    SELECT cargo_type_id, previous_level AS source, target, avg((risk_level = target)::INT) AS chance
    FROM (SELECT *, unnest(['Low', 'Moderate', 'High', 'Very High']) AS target FROM day_to_day)
    WHERE 'Unknown' NOT IN (previous_level, risk_level)
    GROUP BY ALL
), outlook AS (
    SELECT cargo_type_id, source AS from_level, 1 AS days_ahead, target AS to_level, chance AS probability
    FROM seen
    UNION ALL
    SELECT outlook.cargo_type_id, from_level, days_ahead + 1, coalesce(target, to_level),
           sum(probability * coalesce(chance, 1))
    FROM outlook LEFT JOIN seen ON seen.cargo_type_id = outlook.cargo_type_id AND source = to_level
    WHERE days_ahead < 7
    GROUP BY ALL
)
SELECT * FROM outlook
