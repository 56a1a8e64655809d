-- Every order's total recomputed from its lines.
SELECT o.id AS order_id, CAST(coalesce(s.t, 0) AS DECIMAL(10,2)) AS total_price
FROM guest_orders o
LEFT JOIN (SELECT order_id, sum(coalesce(quantity * item_price, 0)) AS t FROM order_items GROUP BY 1) s
  ON s.order_id = o.id
