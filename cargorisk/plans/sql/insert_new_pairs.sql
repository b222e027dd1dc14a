-- uses: stored_pairs, delivered_pairs
SELECT *, false AS is_new FROM stored_pairs
UNION ALL SELECT *, true FROM delivered_pairs ANTI JOIN warehouse_cargo USING (warehouse_id, cargo_type_id)
