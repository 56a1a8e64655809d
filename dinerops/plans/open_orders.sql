-- Open-order calls: client, waiter, then the first call for a new number opens it.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'open_order'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
cl AS (
  SELECT coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA'
                                    ELSE 'Client_' || CAST(id AS VARCHAR) END) AS code, min(id) AS client_id
  FROM client GROUP BY 1
),
w AS (SELECT full_name, min(id) AS waiter_id FROM waiter WHERE full_name IS NOT NULL GROUP BY 1),
ord AS (
  SELECT coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') AS number, min(id) AS order_id
  FROM guest_orders GROUP BY 1
),
j AS (
  SELECT c.request_id, c.order_number, c.called_at, cl.client_id, w.waiter_id
  FROM calls c LEFT JOIN cl ON c.client_code = cl.code LEFT JOIN w ON c.waiter_name = w.full_name
),
firsts AS (
  SELECT order_number, min(request_id) AS fid FROM j
  WHERE client_id IS NOT NULL AND waiter_id IS NOT NULL AND order_number IS NOT NULL
    AND order_number NOT IN (SELECT number FROM ord)
  GROUP BY 1
),
judged AS (
  SELECT j.*, CASE WHEN client_id IS NULL THEN 'CLIENT_NOT_FOUND' WHEN waiter_id IS NULL THEN 'WAITER_NOT_FOUND'
                   WHEN f.fid = j.request_id THEN 'OK' ELSE 'ORDER_EXISTS' END AS outcome
  FROM j LEFT JOIN firsts f USING (order_number)
)
SELECT request_id, outcome FROM judged
