-- Orders, bookings and cancelled bookings per client.
SELECT c.id,
  (SELECT count(*) FROM guest_orders o WHERE o.client_id = c.id) AS orders,
  (SELECT count(*) FROM reservation r WHERE r.client_id = c.id) AS reservations,
  (SELECT count(*) FROM reservation r WHERE r.client_id = c.id AND r.status = 'cancelled') AS cancelled
FROM client c
