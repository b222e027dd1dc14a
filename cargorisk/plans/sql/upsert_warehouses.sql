-- uses: delivery_gate
WITH delivered AS (
    SELECT DISTINCT ON (warehouse_id) warehouse_id, warehouse_name, street_address, location_id
    FROM warehouse_feed JOIN delivery_gate USING (delivery_id) WHERE accepted
    ORDER BY line_id DESC
), changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM warehouses)
SELECT *, if(warehouse_id IN (SELECT warehouse_id FROM warehouses), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL SELECT *, 'unchanged' FROM warehouses ANTI JOIN changed USING (warehouse_id)
