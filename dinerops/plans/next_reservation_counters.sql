-- Highest well-formed counter and the next one, per two-digit booking year.
WITH n AS (
  SELECT substr(reservation_number, 4, 2) AS yy,
    regexp_full_match(reservation_number, 'БР/[0-9]{2}/[0-9]{10}') AS ok,
    substr(reservation_number, 7, 10) AS part
  FROM reservation WHERE regexp_matches(reservation_number, '^БР/[0-9]{2}/')
)
SELECT yy, max(CASE WHEN ok THEN CAST(part AS BIGINT) END) AS max_counter,
  coalesce(max(CASE WHEN ok THEN CAST(part AS BIGINT) END) + 1, 1) AS next_counter,
  CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS bad_counters
FROM n GROUP BY yy
