-- uses: warehouse_page_detail as detail
-- uses: risk_matrix_cells, warehouse_level_counts, threshold_proximity, action_queue
SELECT panel, warehouse_name, cargo_name, risk_level, assessments, actual_temp, cargo_temp_threshold
FROM (
    SELECT 'risk_matrix_cells' AS panel, * FROM risk_matrix_cells
    UNION ALL BY NAME SELECT 'warehouse_level_counts' AS panel, * FROM warehouse_level_counts
    UNION ALL BY NAME SELECT 'threshold_proximity' AS panel, * FROM threshold_proximity
    UNION ALL BY NAME SELECT 'action_queue' AS panel, * FROM action_queue
)
