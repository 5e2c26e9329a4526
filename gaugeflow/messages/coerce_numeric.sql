-- uses: raw_readings
SELECT log_offset, variable_id, string_val, double_val FROM raw_readings
