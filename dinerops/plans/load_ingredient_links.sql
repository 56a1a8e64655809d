-- New (dish, ingredient) id pairs named by link calls.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'menu_ingredient_insert'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
found AS (
  SELECT DISTINCT m.id AS menu_id, i.id AS ingredient_id
  FROM calls c JOIN menu m ON c.menu_name = m.name JOIN ingredient i ON c.ingredient_name = i.name
)
SELECT * FROM found f
WHERE NOT EXISTS (SELECT 1 FROM menu_ingredient m WHERE m.menu_id = f.menu_id AND m.ingredient_id = f.ingredient_id)
