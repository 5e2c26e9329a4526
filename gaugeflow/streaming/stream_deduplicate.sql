-- uses: keyed_log_readings
SELECT DISTINCT device_id, event_time, variable_id, string_val, double_val FROM keyed_log_readings
