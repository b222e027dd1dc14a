-- uses: assessed
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY elevated DESC, very_high DESC, warehouse_id))::INT
           AS position,
       warehouse_id, warehouse_name, assessments, elevated, very_high
FROM (
    SELECT state, warehouse_id, warehouse_name, count(*) AS assessments,
           count(*) FILTER (risk_score >= 3) AS elevated, count(*) FILTER (risk_score = 4) AS very_high
    FROM assessed LEFT JOIN locations USING (location_id) GROUP BY ALL
)
WHERE elevated > 0
QUALIFY position <= 10
