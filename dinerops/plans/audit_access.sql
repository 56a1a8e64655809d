-- Each logged access marked granted or not.
WITH grants AS (
  SELECT * FROM (VALUES ('x', 'x', 'x')) t(r, p, o) WHERE false
  UNION ALL SELECT 'restaurant_admin', p, t FROM unnest(['SELECT','INSERT','UPDATE','DELETE']) a(p),
    unnest(['client','waiter','restaurant_table','menu','ingredient','menu_ingredient','orders','order_items','reservation','reservation_tables','reservation_items']) b(t)
  UNION ALL SELECT 'restaurant_admin', 'EXECUTE', t FROM unnest(['restaurant_table_insert','reservation_insert_auto','ingredient_delete','menu_ingredient_insert','order_add_item_recalc','reservation_cancel','reservation_item_insert']) b(t)
  UNION ALL SELECT 'restaurant_manager', p, t FROM unnest(['SELECT','INSERT','UPDATE']) a(p),
    unnest(['restaurant_table','reservation','reservation_tables','reservation_items','orders','order_items']) b(t)
  UNION ALL SELECT 'restaurant_manager', 'SELECT', t FROM unnest(['client','menu','ingredient','menu_ingredient']) b(t)
  UNION ALL SELECT 'restaurant_manager', 'EXECUTE', t FROM unnest(['restaurant_table_insert','reservation_insert_auto','menu_ingredient_insert','order_add_item_recalc','reservation_cancel','reservation_item_insert']) b(t)
  UNION ALL SELECT 'restaurant_waiter', 'SELECT', t FROM unnest(['restaurant_table','reservation','reservation_tables','reservation_items','orders','order_items','client','menu']) b(t)
)
SELECT l.event_id, EXISTS (SELECT 1 FROM grants g WHERE g.r = l.role_name AND g.p = l.privilege AND g.o = l.object_name) AS allowed
FROM access_log l
