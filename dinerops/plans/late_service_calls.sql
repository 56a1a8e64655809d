-- Calls received more than an hour after they were made.
SELECT DISTINCT request_id, procedure, called_at, received_at,
  CAST(floor(date_diff('microsecond', called_at, received_at) / 1000000) AS BIGINT) AS delay_seconds
FROM service_calls WHERE received_at > called_at + INTERVAL 1 HOUR
