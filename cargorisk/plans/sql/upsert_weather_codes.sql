-- uses: delivery_gate
WITH delivered AS (
    SELECT weather_code_id, arg_max(description, line_id) AS wording
    FROM code_feed JOIN delivery_gate USING (delivery_id) WHERE accepted
    GROUP BY ALL
)
SELECT weather_code_id, coalesce(wording, stored.description) AS description,
       icon, severity_level, category, color_hex,
       CASE WHEN stored.description IS NULL THEN 'inserted'
            WHEN wording <> stored.description THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM weather_codes AS stored FULL JOIN delivered USING (weather_code_id)
