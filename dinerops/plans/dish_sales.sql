-- Lines, units and revenue per dish on order lines.
SELECT s.menu_id, m.name, s.lines, s.units, s.revenue FROM (
  SELECT menu_id, count(*) AS lines, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units,
    CAST(sum(coalesce(quantity * item_price, 0)) AS DECIMAL(20,2)) AS revenue
  FROM order_items GROUP BY menu_id
) s LEFT JOIN menu m ON m.id = s.menu_id
