-- Order-line calls applied in request order: outcome and recomputed order total.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'order_add_item_recalc'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
ord AS (
  SELECT coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') AS number, min(id) AS order_id
  FROM guest_orders GROUP BY 1
),
dish AS (SELECT name, min(id) AS menu_id, arg_min(price, id) AS price FROM menu WHERE name IS NOT NULL GROUP BY name),
judged AS (
  SELECT c.request_id, c.quantity, o.order_id, d.price,
    CASE WHEN o.order_id IS NULL THEN 'ORDER_NOT_FOUND'
         WHEN d.menu_id IS NULL THEN 'DISH_NOT_FOUND'
         WHEN c.quantity < 1 THEN 'QUANTITY_BELOW_ONE' ELSE 'OK' END AS outcome
  FROM calls c LEFT JOIN ord o ON c.order_number = o.number LEFT JOIN dish d ON c.menu_name = d.name
),
base AS (SELECT order_id, sum(coalesce(quantity * item_price, 0)) AS s FROM order_items GROUP BY order_id)
SELECT j.request_id, j.outcome,
  CASE WHEN j.outcome = 'OK' THEN CAST(coalesce(b.s, 0) + sum(coalesce(j.quantity * j.price, 0))
    OVER (PARTITION BY j.order_id, j.outcome ORDER BY j.request_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(10,2)) END
    AS order_total
FROM judged j LEFT JOIN base b ON j.order_id = b.order_id
