-- Dishes on at least one percent of all order lines, with their share.
SELECT menu_id, count(*) / (SELECT count(*) FROM order_items) AS share FROM order_items
GROUP BY menu_id HAVING count(*) / (SELECT count(*) FROM order_items) >= 0.01
