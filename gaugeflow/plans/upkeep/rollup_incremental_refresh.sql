-- uses: log_readings
SELECT device_id, variable_id, event_time::DATE AS event_date, count(*) AS readings,
       min(double_val) AS min_value, max(double_val) AS max_value, avg(double_val) AS mean_value,
       stddev_pop(double_val) AS stddev_value, count(*) FILTER (is_new) AS new_readings
FROM (
    SELECT device_id, variable_id, event_time, double_val, false AS is_new FROM telemetry
    UNION ALL
    SELECT device_id, variable_id, event_time, double_val, true FROM log_readings
    WHERE log_time >= '2026-01-03 00:00:00Z'
)
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
  AND isfinite(double_val)
GROUP BY ALL
