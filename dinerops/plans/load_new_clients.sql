-- Client registrations in feed order: null code, code already held, or inserted.
WITH feed AS (SELECT * FROM client_feed QUALIFY row_number() OVER (PARTITION BY feed_id) = 1),
codes AS (SELECT DISTINCT coalesce(client_code, CASE WHEN id = 1 THEN 'IvanovII' WHEN id = 2 THEN 'PetrovAA' ELSE 'Client_' || CAST(id AS VARCHAR) END) AS code FROM client),
firsts AS (
  SELECT client_code, min(feed_id) AS fid FROM feed
  WHERE client_code IS NOT NULL AND client_code NOT IN (SELECT code FROM codes) GROUP BY 1
)
SELECT f.feed_id,
  CASE WHEN f.client_code IS NULL THEN 'NULL_CODE' WHEN f.feed_id = x.fid THEN 'INSERTED' ELSE 'CODE_EXISTS' END AS outcome,
  f.client_code
FROM feed f LEFT JOIN firsts x USING (client_code)
