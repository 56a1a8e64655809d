-- Reset calls: known orders lose all their lines on the first reset.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'reset_order'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
ord AS (
  SELECT coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') AS number, min(id) AS order_id
  FROM guest_orders GROUP BY 1
),
j AS (SELECT c.request_id, o.order_id FROM calls c LEFT JOIN ord o ON c.order_number = o.number),
n AS (SELECT order_id, count(*) AS lines FROM order_items GROUP BY 1)
SELECT j.request_id, CASE WHEN j.order_id IS NULL THEN 'ORDER_NOT_FOUND' ELSE 'OK' END AS outcome,
  CAST(CASE WHEN j.order_id IS NULL THEN NULL
            WHEN row_number() OVER (PARTITION BY j.order_id ORDER BY j.request_id) = 1 THEN coalesce(n.lines, 0)
            ELSE 0 END AS BIGINT) AS lines_removed
FROM j LEFT JOIN n USING (order_id)
