WITH pauses AS (
    SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
           AS gap_start,
           event_time AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS pause
    FROM (SELECT DISTINCT device_id, event_time FROM telemetry WHERE event_time IS NOT NULL)
), usual AS (
    SELECT device_id, list(pause ORDER BY pause NULLS LAST)[(count(pause) + 1) // 2] AS usual_pause
    FROM pauses GROUP BY device_id HAVING count(pause) >= 10
)
SELECT device_id, gap_start, gap_end, pause / 1e6 AS gap_seconds, usual_pause / 1e6 AS usual_seconds
FROM pauses JOIN usual USING (device_id)
WHERE pause > 3 * usual_pause
