-- Pre-order calls: booking, dish, quantity, then serve time against the visit's time of day.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'reservation_item_insert'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
r AS (
  SELECT reservation_number, id AS reservation_id, planned_visit_at AS visit FROM reservation
  WHERE reservation_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reservation_number ORDER BY id) = 1
),
d AS (
  SELECT name, id AS menu_id FROM menu WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1
),
judged AS (
  SELECT c.request_id, r.reservation_id, d.menu_id, c.quantity, c.serve_time,
    CASE WHEN r.reservation_id IS NULL THEN 'RESERVATION_NOT_FOUND'
         WHEN d.menu_id IS NULL THEN 'DISH_NOT_FOUND'
         WHEN c.quantity < 1 THEN 'QUANTITY_BELOW_ONE'
         WHEN c.serve_time < hour(r.visit) * 3600000000 + minute(r.visit) * 60000000 + microsecond(r.visit)
           THEN 'SERVE_BEFORE_VISIT'
         ELSE 'OK' END AS outcome
  FROM calls c LEFT JOIN r ON c.reservation_number = r.reservation_number LEFT JOIN d ON c.menu_name = d.name
)
SELECT request_id, outcome FROM judged
