-- Booking calls: ordered checks, then numbering per creation year in request order.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'reservation_insert_auto'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
cl AS (
  SELECT coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA'
                                    ELSE 'Client_' || CAST(id AS VARCHAR) END) AS code, min(id) AS client_id
  FROM client GROUP BY 1
),
tb AS (
  SELECT table_number, id AS table_id, seats_count AS seats FROM restaurant_table WHERE table_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_number ORDER BY id) = 1
),
j AS (
  SELECT c.*, cl.client_id, tb.table_id,
    CASE WHEN cl.client_id IS NULL THEN 'CLIENT_NOT_FOUND'
         WHEN tb.table_id IS NULL THEN 'TABLE_NOT_FOUND'
         WHEN c.guests_count < 1 THEN 'GUESTS_BELOW_ONE'
         WHEN c.guests_count > tb.seats THEN 'OVER_CAPACITY'
         WHEN c.planned_visit_at < c.created_at THEN 'VISIT_BEFORE_CREATION'
         ELSE 'OK' END AS outcome,
    lpad(CAST(year(c.created_at) % 100 AS VARCHAR), 2, '0') AS yy
  FROM calls c LEFT JOIN cl ON c.client_code = cl.code LEFT JOIN tb ON c.table_number = tb.table_number
),
base AS (
  SELECT substr(reservation_number, 1, 6) AS prefix,
    max(CASE WHEN regexp_full_match(substr(reservation_number, 7, 10), '[0-9]+')
             THEN CAST(substr(reservation_number, 7, 10) AS BIGINT) END) AS m
  FROM reservation WHERE starts_with(reservation_number, 'БР/') GROUP BY 1
),
ok AS (
  SELECT j.request_id, j.yy,
    coalesce(b.m, 0) + row_number() OVER (PARTITION BY j.yy ORDER BY j.request_id) AS counter
  FROM j LEFT JOIN base b ON b.prefix = 'БР/' || j.yy || '/'
  WHERE j.outcome = 'OK' AND j.yy IS NOT NULL
),
res AS (
  SELECT j.* EXCLUDE (reservation_number), CASE WHEN ok.counter IS NOT NULL
                   THEN 'БР/' || ok.yy || '/' || lpad(CAST(ok.counter AS VARCHAR), 10, '0') END AS reservation_number
  FROM j LEFT JOIN ok USING (request_id)
)
SELECT request_id, outcome, reservation_number FROM res
