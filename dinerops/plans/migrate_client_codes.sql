-- Client codes after the migration.
SELECT id, coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA' ELSE 'Client_' || CAST(id AS VARCHAR) END) AS client_code FROM client
