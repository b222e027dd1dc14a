-- The distinct pairs of the accepted deliveries.
-- uses: delivery_gate
SELECT DISTINCT warehouse_id, cargo_type_id
FROM pair_feed JOIN delivery_gate USING (delivery_id) WHERE accepted
