-- uses: log_readings
SELECT log_offset, device_id, event_time, variable_id, string_val, double_val FROM log_readings
