-- One row per call.
SELECT DISTINCT * FROM service_calls
