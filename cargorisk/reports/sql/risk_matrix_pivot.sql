-- uses: risk_matrix_cells
WITH grid AS (
    SELECT warehouse_name, unnest((SELECT list(DISTINCT cargo_name) FROM risk_matrix_cells)) AS cargo_name
    FROM (SELECT DISTINCT warehouse_name FROM risk_matrix_cells)
)
SELECT warehouse_name, list(cargo_name ORDER BY cargo_name) AS cargo_names,
       list(coalesce(risk_score, 0) ORDER BY cargo_name) AS scores,
       list(coalesce(risk_level, '') ORDER BY cargo_name) AS labels
FROM grid LEFT JOIN risk_matrix_cells USING (warehouse_name, cargo_name)
GROUP BY ALL
