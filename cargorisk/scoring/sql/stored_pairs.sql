-- A pair that is listed twice counts once.
SELECT DISTINCT * FROM warehouse_cargo
