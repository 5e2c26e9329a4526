-- Stored readings with a whole key and a finite number.
SELECT * FROM telemetry
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
  AND isfinite(double_val)
