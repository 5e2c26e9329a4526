-- uses: raw_readings
SELECT device_id AS message_key, device_id, wire_time AS event_time, variable_id,
       string_val, double_val
FROM raw_readings
