-- One cleaned status per device and time, with its neighbours.
SELECT *,
       lag(status) OVER along AS previous_status, lag(event_time) OVER along AS previous_time,
       lead(status) OVER along AS next_status, lead(event_time) OVER along AS next_time
FROM (
    SELECT device_id, event_time, max(lower(trim(string_val, ' '))) AS status
    FROM telemetry
    WHERE variable_id = 'status'
      AND device_id IS NOT NULL AND event_time IS NOT NULL AND string_val IS NOT NULL
    GROUP BY ALL
)
WINDOW along AS (PARTITION BY device_id ORDER BY event_time)
