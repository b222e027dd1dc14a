-- uses: delivery_gate
WITH delivered AS (
    SELECT DISTINCT ON (cargo_type_id) cargo_type_id, cargo_name,
           TRY_CAST(COLUMNS('_(f|pct)$') AS DECIMAL(5,2)), regulatory_body
    FROM cargo_feed JOIN delivery_gate USING (delivery_id) WHERE accepted
    ORDER BY line_id DESC
), changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM cargo_types)
SELECT *, 'unchanged' AS outcome FROM cargo_types ANTI JOIN changed USING (cargo_type_id)
UNION ALL
SELECT *, if(cargo_type_id IN (SELECT cargo_type_id FROM cargo_types), 'updated', 'inserted') FROM changed
