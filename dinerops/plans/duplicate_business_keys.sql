-- Business keys held by two or more rows.
WITH k AS (
  SELECT 'client' AS table_name, coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA' ELSE 'Client_' || CAST(id AS VARCHAR) END) AS key_value FROM client
  UNION ALL SELECT 'guest_orders', coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') FROM guest_orders
  UNION ALL SELECT 'ingredient', name FROM ingredient
  UNION ALL SELECT 'restaurant_table', table_number FROM restaurant_table
  UNION ALL SELECT 'menu', name FROM menu
  UNION ALL SELECT 'reservation', reservation_number FROM reservation
  UNION ALL SELECT 'menu_ingredient', CAST(menu_id AS VARCHAR) || ',' || CAST(ingredient_id AS VARCHAR) FROM menu_ingredient
)
SELECT table_name, key_value, count(*) AS rows FROM k WHERE key_value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
