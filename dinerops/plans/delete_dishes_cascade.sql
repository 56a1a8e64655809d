-- Links removed with the dishes whose id is divisible by 10.
SELECT menu_id, ingredient_id, count(*) AS copies FROM menu_ingredient WHERE menu_id % 10 = 0 GROUP BY 1, 2
