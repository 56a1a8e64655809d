-- Not-null and length rules on the key columns after the migration.
WITH c AS (SELECT id, coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA' ELSE 'Client_' || CAST(id AS VARCHAR) END) AS k FROM client),
o AS (SELECT id, coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') AS k FROM guest_orders)
SELECT DISTINCT * FROM (
  SELECT 'client' AS table_name, id AS row_id, 'client_code' AS column_name, 'TOO_LONG' AS rule FROM c WHERE length(k) > 20
  UNION ALL SELECT 'guest_orders', id, 'order_number', 'TOO_LONG' FROM o WHERE length(k) > 20
  UNION ALL SELECT 'ingredient', id, 'name', 'NULL' FROM ingredient WHERE name IS NULL
  UNION ALL SELECT 'ingredient', id, 'name', 'TOO_LONG' FROM ingredient WHERE length(name) > 100
  UNION ALL SELECT 'menu_ingredient', menu_id, 'menu_id', 'NULL' FROM menu_ingredient WHERE menu_id IS NULL
  UNION ALL SELECT 'menu_ingredient', menu_id, 'ingredient_id', 'NULL' FROM menu_ingredient WHERE ingredient_id IS NULL
)
