-- Orders whose stored total is null or differs from the sum of their lines.
WITH t AS (
  SELECT o.id AS order_id, o.total_price AS stored_total, CAST(coalesce(s.t, 0) AS DECIMAL(10,2)) AS line_total
  FROM guest_orders o
  LEFT JOIN (SELECT order_id, sum(coalesce(quantity * item_price, 0)) AS t FROM order_items GROUP BY 1) s
    ON s.order_id = o.id
)
SELECT * FROM t WHERE stored_total IS NULL OR stored_total <> line_total
