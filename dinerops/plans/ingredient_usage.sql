-- Link rows and distinct dishes per ingredient.
SELECT i.id, i.name, coalesce(u.links, 0) AS links, coalesce(u.dishes, 0) AS dishes
FROM ingredient i
LEFT JOIN (SELECT ingredient_id, count(*) AS links, count(DISTINCT menu_id) AS dishes FROM menu_ingredient GROUP BY 1) u
  ON u.ingredient_id = i.id
