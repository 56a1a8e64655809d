-- Active bookings and guests per visit date.
SELECT CAST(planned_visit_at AS DATE) AS visit_date, count(*) AS bookings,
  CAST(sum(coalesce(guests_count, 0)) AS BIGINT) AS guests
FROM reservation WHERE status = 'active' AND planned_visit_at IS NOT NULL GROUP BY 1
