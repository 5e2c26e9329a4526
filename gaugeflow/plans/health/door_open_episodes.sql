-- uses: points
WITH reports AS (
    SELECT device_id, event_time, bool_or(lower(trim(string_val, ' ')) = 'true') AS is_open
    FROM telemetry
    WHERE variable_id = 'door_open' AND lower(trim(string_val, ' ')) IN ('true', 'false')
      AND device_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lead(event_time) OVER along AS next_time,
           is_open <> lag(is_open) OVER along
               OR event_time > lag(event_time) OVER along + INTERVAL 3 HOURS AS starts
    FROM reports
    LEFT JOIN (SELECT * FROM points WHERE variable_id = 'temperature') USING (device_id, event_time)
    WINDOW along AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, min(event_time) AS opened_at,
       last(CASE WHEN next_time <= event_time + INTERVAL 3 HOURS THEN next_time END
            ORDER BY event_time) AS closed_at,
       count(*) AS reports, max(value) AS max_temperature
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM linked
)
WHERE is_open
GROUP BY device_id, run
