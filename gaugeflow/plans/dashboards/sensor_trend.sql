-- uses: measurements
SELECT device_id, variable_id, date_trunc('day', event_time) AS bucket_start, count(*) AS readings,
       min(double_val) AS min_value, max(double_val) AS max_value, avg(double_val) AS mean_value
FROM measurements
GROUP BY ALL
