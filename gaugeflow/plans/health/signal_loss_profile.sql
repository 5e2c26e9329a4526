-- uses: points, effective_settings
WITH pauses AS (
    SELECT device_id, event_time,
           epoch(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) - event_time)
               AS pause
    FROM (SELECT DISTINCT device_id, event_time FROM telemetry WHERE event_time IS NOT NULL)
), measured AS (
    SELECT * FROM pauses JOIN points USING (device_id, event_time)
    WHERE variable_id = 'rssi' AND pause IS NOT NULL
)
SELECT floor(value / 5) * 5 AS rssi_from, count(DISTINCT m.device_id) AS devices,
       count(*) AS messages, count(*) FILTER (pause > 1.5 * interval_seconds) AS overdue,
       overdue / messages AS overdue_share
FROM measured AS m
ASOF JOIN effective_settings AS s ON s.device_id = m.device_id AND event_time >= valid_from
WHERE isfinite(interval_seconds) AND interval_seconds > 0
GROUP BY rssi_from
