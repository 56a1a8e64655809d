-- Ingredient deletions: unknown or already deleted, in use, or OK.
WITH calls AS (
  SELECT * FROM service_calls WHERE procedure = 'ingredient_delete'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
ing AS (SELECT name, min(id) AS iid FROM ingredient GROUP BY name),
d AS (SELECT c.request_id, i.iid FROM calls c LEFT JOIN ing i ON c.ingredient_name = i.name),
first AS (
  SELECT iid, min(request_id) AS fid FROM d
  WHERE iid IS NOT NULL AND iid NOT IN (SELECT ingredient_id FROM menu_ingredient) GROUP BY iid
)
SELECT d.request_id,
  CASE WHEN d.iid IS NULL OR d.request_id > f.fid THEN 'INGREDIENT_NOT_FOUND'
       WHEN f.fid = d.request_id THEN 'OK' ELSE 'INGREDIENT_IN_USE' END AS outcome
FROM d LEFT JOIN first f USING (iid)
