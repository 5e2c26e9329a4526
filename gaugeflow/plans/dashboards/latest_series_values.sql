SELECT device_id, event_time, variable_id, string_val, double_val,
       (epoch_us(TIMESTAMPTZ '2026-01-03 00:00:00Z') - epoch_us(event_time)) // 1000000
           AS age_seconds,
       age_seconds > 21600 AS stale
FROM telemetry
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time < '2026-01-03 00:00:00Z'
QUALIFY row_number() OVER (
    PARTITION BY device_id, variable_id
    ORDER BY event_time DESC, string_val DESC NULLS LAST, double_val DESC NULLS LAST) = 1
