-- uses: measurements
WITH reports AS (
    SELECT device_id, event_time, max(string_val) AS firmware
    FROM telemetry
    WHERE variable_id = 'firmware' AND event_time IS NOT NULL AND string_val IS NOT NULL
    GROUP BY ALL
)
SELECT variable_id, firmware, count(DISTINCT m.device_id) AS devices, count(*) AS readings,
       min(double_val) AS min_value, max(double_val) AS max_value, avg(double_val) AS mean_value
FROM measurements AS m
ASOF LEFT JOIN reports AS r ON r.device_id = m.device_id AND m.event_time >= r.event_time
WHERE variable_id <> 'firmware'
GROUP BY ALL
