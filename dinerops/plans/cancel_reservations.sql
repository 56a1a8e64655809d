-- Cancellation calls: booking found with a visit time, and at least a day's notice.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'reservation_cancel'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
r AS (
  SELECT reservation_number, planned_visit_at AS visit FROM reservation WHERE reservation_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reservation_number ORDER BY id) = 1
),
judged AS (
  SELECT c.request_id, c.reservation_number, c.cancelled_at,
    CASE WHEN r.visit IS NULL THEN 'RESERVATION_NOT_FOUND'
         WHEN c.cancelled_at > r.visit - INTERVAL 1 DAY THEN 'TOO_LATE' ELSE 'OK' END AS outcome
  FROM calls c LEFT JOIN r ON c.reservation_number = r.reservation_number
)
SELECT request_id, outcome FROM judged
