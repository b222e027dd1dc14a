SELECT delivery_id, table_name, key_value, count(*) - 1 AS violations
FROM (
    SELECT delivery_id, 'warehouse_feed', warehouse_id FROM warehouse_feed
    UNION ALL SELECT delivery_id, 'cargo_feed', cargo_type_id FROM cargo_feed
) AS ids(delivery_id, table_name, key_value)
GROUP BY ALL
HAVING count(*) > 1
