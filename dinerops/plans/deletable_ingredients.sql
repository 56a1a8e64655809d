-- Ingredients no link row carries.
SELECT id, name FROM ingredient WHERE id NOT IN (SELECT ingredient_id FROM menu_ingredient)
