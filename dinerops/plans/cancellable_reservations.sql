-- Bookings a cancellation at 2024-06-01 00:00:00 would accept.
SELECT id, reservation_number, planned_visit_at, status FROM reservation
WHERE planned_visit_at IS NOT NULL AND reservation_number IS NOT NULL
  AND NOT (TIMESTAMP '2024-06-01 00:00:00' > planned_visit_at - INTERVAL 1 DAY)
