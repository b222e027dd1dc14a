SELECT delivery_id, table_name, column_name, count(*) AS violations
FROM (
    SELECT delivery_id, 'warehouse_feed', 'warehouse_id' FROM warehouse_feed WHERE warehouse_id IS NULL
    UNION ALL SELECT delivery_id, 'warehouse_feed', 'warehouse_name' FROM warehouse_feed WHERE warehouse_name IS NULL
    UNION ALL SELECT delivery_id, 'cargo_feed', 'cargo_type_id' FROM cargo_feed WHERE cargo_type_id IS NULL
    UNION ALL SELECT delivery_id, 'cargo_feed', 'cargo_name' FROM cargo_feed WHERE cargo_name IS NULL
    UNION ALL SELECT delivery_id, 'cargo_feed', 'temp_max_f' FROM cargo_feed WHERE temp_max_f IS NULL
    UNION ALL SELECT delivery_id, 'cargo_feed', 'humidity_max_pct' FROM cargo_feed WHERE humidity_max_pct IS NULL
    UNION ALL SELECT delivery_id, 'pair_feed', 'warehouse_id' FROM pair_feed WHERE warehouse_id IS NULL
    UNION ALL SELECT delivery_id, 'pair_feed', 'cargo_type_id' FROM pair_feed WHERE cargo_type_id IS NULL
) AS gaps(delivery_id, table_name, column_name)
GROUP BY ALL
