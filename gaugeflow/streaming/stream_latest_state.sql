-- uses: keyed_log_readings
SELECT device_id, event_time, variable_id, string_val, double_val, log_offset
FROM keyed_log_readings
WHERE event_time <= log_time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY device_id, variable_id
                           ORDER BY event_time DESC, log_offset DESC) = 1
