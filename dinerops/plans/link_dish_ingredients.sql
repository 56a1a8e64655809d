-- Dish-ingredient link calls: dish, ingredient, then each new pair once.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'menu_ingredient_insert'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
dish AS (SELECT name, min(id) AS mid FROM menu WHERE name IS NOT NULL GROUP BY name),
ing AS (SELECT name, min(id) AS iid FROM ingredient GROUP BY name),
l AS (
  SELECT c.request_id, c.caller_role, c.menu_name, c.ingredient_name, d.mid, i.iid
  FROM calls c LEFT JOIN dish d ON c.menu_name = d.name LEFT JOIN ing i ON c.ingredient_name = i.name
),
firsts AS (
  SELECT mid, iid, min(request_id) AS fid FROM l
  WHERE mid IS NOT NULL AND iid IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM menu_ingredient m WHERE m.menu_id = l.mid AND m.ingredient_id = l.iid)
  GROUP BY 1, 2
),
judged AS (
  SELECT l.*, CASE WHEN l.mid IS NULL THEN 'DISH_NOT_FOUND' WHEN l.iid IS NULL THEN 'INGREDIENT_NOT_FOUND'
                   WHEN f.fid = l.request_id THEN 'OK' ELSE 'ALREADY_LINKED' END AS outcome
  FROM l LEFT JOIN firsts f ON l.mid = f.mid AND l.iid = f.iid
)
SELECT request_id, outcome FROM judged
