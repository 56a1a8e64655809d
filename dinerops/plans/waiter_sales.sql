-- Orders and line revenue per waiter.
SELECT w.id, count(o.id) AS orders, CAST(coalesce(sum(coalesce(l.amount, 0)), 0) AS DECIMAL(20,2)) AS revenue
FROM waiter w
LEFT JOIN guest_orders o ON o.waiter_id = w.id
LEFT JOIN (SELECT order_id, sum(coalesce(quantity * item_price, 0)) AS amount FROM order_items GROUP BY 1) l
  ON l.order_id = o.id
GROUP BY w.id
