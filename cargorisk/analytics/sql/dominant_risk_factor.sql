-- uses: assessed
SELECT warehouse_id, count(*) AS assessments,
       count(*) FILTER (temp_risk LIKE '%High') AS temp_elevated,
       count(*) FILTER (humidity_risk LIKE '%High') AS humidity_elevated,
       count(*) FILTER (temp_risk LIKE '%High' AND humidity_risk LIKE '%High') AS both_elevated,
       CASE WHEN temp_elevated + humidity_elevated = 0 THEN 'none'
            WHEN temp_elevated = humidity_elevated THEN 'both'
            WHEN temp_elevated > humidity_elevated THEN 'temperature'
            ELSE 'humidity' END AS dominant_factor
FROM assessed
GROUP BY warehouse_id
