-- Arguments with no exact key match whose trimmed, NFC, lower-cased form matches a key.
WITH calls AS (SELECT * FROM service_calls QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
args AS (
  UNPIVOT (SELECT request_id, table_number, client_code, order_number, menu_name, ingredient_name,
                  reservation_number, waiter_name FROM calls)
  ON table_number, client_code, order_number, menu_name, ingredient_name, reservation_number, waiter_name
  INTO NAME argument VALUE value
),
keys AS (
  SELECT DISTINCT * FROM (
    SELECT 'table_number' AS argument, table_number AS value FROM restaurant_table
    UNION ALL SELECT 'client_code', coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA' ELSE 'Client_' || CAST(id AS VARCHAR) END) FROM client
    UNION ALL SELECT 'order_number', coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') FROM guest_orders
    UNION ALL SELECT 'menu_name', name FROM menu
    UNION ALL SELECT 'ingredient_name', name FROM ingredient
    UNION ALL SELECT 'reservation_number', reservation_number FROM reservation
    UNION ALL SELECT 'waiter_name', full_name FROM waiter
  ) WHERE value IS NOT NULL
),
norm_keys AS (SELECT argument, lower(nfc_normalize(trim(value))) AS norm, count(*) AS candidates FROM keys GROUP BY 1, 2)
SELECT a.request_id, a.argument, a.value, n.candidates
FROM args a JOIN norm_keys n ON n.argument = a.argument AND n.norm = lower(nfc_normalize(trim(a.value)))
WHERE a.value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.argument = a.argument AND k.value = a.value)
