-- uses: log_readings, daily_index_name
SELECT log_offset AS doc_id, index_name, device_id,
       date_trunc('millisecond', event_time) AS event_time, variable_id,
       if(json_type(document, '$.string_val') = 'NULL', 'null', string_val) AS string_term,
       CASE WHEN isfinite(double_val) THEN double_val END AS double_val
FROM log_readings JOIN daily_index_name USING (log_offset)
