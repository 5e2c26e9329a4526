-- uses: log_readings
WITH missing AS (
    SELECT * FROM log_readings ANTI JOIN telemetry USING (device_id, variable_id, event_time)
    WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY device_id, variable_id, event_time)
)
SELECT year, month, day, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_inserted, count(*) AS rows_after,
       sum(double_val) FILTER (is_new AND isfinite(double_val)) AS inserted_sum
FROM (
    SELECT year, month, day, double_val, false AS is_new FROM telemetry
    UNION ALL
    SELECT year(event_time)::INT, month(event_time)::INT, day(event_time)::INT, double_val, true
    FROM missing
)
GROUP BY ALL
