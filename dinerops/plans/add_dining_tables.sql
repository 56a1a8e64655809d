-- Table-creation calls: the first call for a new number adds it, the rest exist.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'restaurant_table_insert'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
firsts AS (
  SELECT table_number, min(request_id) AS first_id FROM calls
  WHERE table_number IS NOT NULL
    AND table_number NOT IN (SELECT table_number FROM restaurant_table WHERE table_number IS NOT NULL)
  GROUP BY 1
)
SELECT c.request_id,
  CASE WHEN c.table_number IS NULL OR c.request_id = f.first_id THEN 'OK' ELSE 'TABLE_EXISTS' END AS outcome
FROM calls c LEFT JOIN firsts f USING (table_number)
