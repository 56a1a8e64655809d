-- Calls per procedure and hour made, with the late ones.
WITH calls AS (SELECT * FROM service_calls QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT procedure, date_trunc('hour', called_at) AS hour, count(*) AS calls,
  CAST(sum(CASE WHEN received_at >= date_trunc('hour', called_at) + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_calls
FROM calls GROUP BY 1, 2
