-- Malformed reservation numbers, and numbers whose year differs from the creation year.
SELECT id, reservation_number,
  CASE WHEN NOT regexp_full_match(reservation_number, 'БР/[0-9]{2}/[0-9]{10}') THEN 'FORMAT' ELSE 'YEAR' END AS reason
FROM reservation
WHERE reservation_number IS NOT NULL
  AND (NOT regexp_full_match(reservation_number, 'БР/[0-9]{2}/[0-9]{10}')
       OR (created_at IS NOT NULL AND substr(reservation_number, 4, 2) <> lpad(CAST(year(created_at) % 100 AS VARCHAR), 2, '0')))
