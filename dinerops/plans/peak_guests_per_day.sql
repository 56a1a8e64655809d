-- Guests in the house at each arrival and each midnight, by looking at all bookings of that moment.
WITH stays AS (
  SELECT planned_visit_at AS came, planned_visit_at + INTERVAL 2 HOUR AS gone, coalesce(guests_count, 0) AS guests
  FROM reservation WHERE status = 'active' AND planned_visit_at IS NOT NULL
), moments AS (
  SELECT came AS moment FROM stays
  UNION SELECT date_trunc('day', came) FROM stays
  UNION SELECT date_trunc('day', gone - INTERVAL 1 MICROSECOND) FROM stays
), house AS (
  SELECT moment, coalesce(sum(guests), 0) AS guests
  FROM moments LEFT JOIN stays ON came <= moment AND moment < gone GROUP BY moment
), best AS (
  SELECT *, row_number() OVER (PARTITION BY moment::DATE ORDER BY guests DESC, moment) AS place FROM house
)
SELECT moment::DATE AS visit_date, guests::BIGINT AS peak_guests, moment::TIMESTAMP AS peak_at FROM best WHERE place = 1
