-- uses: log_readings
WITH winners AS (
    SELECT * FROM log_readings
    WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY device_id, variable_id, event_time)
)
SELECT w.device_id, w.event_time, w.variable_id, w.string_val, w.double_val,
       if(count(t.device_id) = 0, 'inserted', 'updated') AS action,
       count(t.device_id) AS rows_replaced
FROM winners AS w LEFT JOIN telemetry AS t USING (device_id, variable_id, event_time)
GROUP BY ALL
HAVING rows_replaced = 0
    OR bool_or(t.string_val IS DISTINCT FROM w.string_val
               OR t.double_val IS DISTINCT FROM w.double_val)
