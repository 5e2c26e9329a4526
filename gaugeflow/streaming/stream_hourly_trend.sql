-- uses: keyed_log_readings
SELECT device_id, variable_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       min(double_val) AS min_value, max(double_val) AS max_value, avg(double_val) AS mean_value
FROM keyed_log_readings
WHERE isfinite(double_val)
GROUP BY ALL
