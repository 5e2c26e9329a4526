-- The records that the sliding windows set aside.
-- uses: log_readings
SELECT log_offset FROM log_readings
WHERE variable_id IS NOT NULL AND isfinite(double_val)
  AND event_time NOT BETWEEN log_time - INTERVAL 2 HOURS AND log_time + INTERVAL 1 HOUR
