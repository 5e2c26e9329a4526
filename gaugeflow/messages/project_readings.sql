-- uses: raw_readings
SELECT device_id, event_time, variable_id, string_val, double_val FROM raw_readings
