-- Order numbers after the migration.
SELECT id, coalesce(order_number, 'ЗКЗ-' || lpad(CAST(id AS VARCHAR), 9, '0') || '-23') AS order_number FROM guest_orders
