SELECT delivery_id, column_name, missing_id, count(*) AS pair_lines
FROM (
    SELECT delivery_id, 'warehouse_id', warehouse_id
    FROM pair_feed ANTI JOIN warehouse_feed USING (delivery_id, warehouse_id)
    UNION ALL
    SELECT delivery_id, 'cargo_type_id', cargo_type_id
    FROM pair_feed ANTI JOIN cargo_feed USING (delivery_id, cargo_type_id)
) AS orphans(delivery_id, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
