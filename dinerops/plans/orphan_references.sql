-- Child values without a parent row.
WITH r AS (
  SELECT 'menu_ingredient.menu_id' AS relation, menu_id AS v FROM menu_ingredient WHERE menu_id NOT IN (SELECT id FROM menu)
  UNION ALL SELECT 'menu_ingredient.ingredient_id', ingredient_id FROM menu_ingredient WHERE ingredient_id NOT IN (SELECT id FROM ingredient)
  UNION ALL SELECT 'order_items.order_id', order_id FROM order_items WHERE order_id NOT IN (SELECT id FROM guest_orders)
  UNION ALL SELECT 'order_items.menu_id', menu_id FROM order_items WHERE menu_id NOT IN (SELECT id FROM menu)
  UNION ALL SELECT 'guest_orders.client_id', client_id FROM guest_orders WHERE client_id NOT IN (SELECT id FROM client)
  UNION ALL SELECT 'guest_orders.waiter_id', waiter_id FROM guest_orders WHERE waiter_id NOT IN (SELECT id FROM waiter)
  UNION ALL SELECT 'reservation.client_id', client_id FROM reservation WHERE client_id NOT IN (SELECT id FROM client)
)
SELECT relation, v AS missing_id, count(*) AS rows FROM r WHERE v IS NOT NULL GROUP BY 1, 2
