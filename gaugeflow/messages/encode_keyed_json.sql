-- uses: raw_readings
SELECT device_id AS message_key,
       '{' || concat_ws(',',
           '"device_id":' || to_json(device_id),
           '"event_time":' || strftime(event_time, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
           '"variable_id":' || to_json(variable_id),
           '"string_val":' || to_json(string_val),
           '"double_val":' || CASE
               WHEN NOT isfinite(double_val) THEN '"' || to_json(double_val) || '"'
               WHEN double_val <> 0 AND (abs(double_val) < 1e-3 OR abs(double_val) >= 1e7)
               THEN regexp_replace(format('{:.14E}', double_val), '(\.\d+?)0*E\+?(-?)0*', '\1E\2')
               ELSE double_val::VARCHAR END
       ) || '}' AS message_value
FROM raw_readings
