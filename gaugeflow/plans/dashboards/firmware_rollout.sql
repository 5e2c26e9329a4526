WITH reports AS (
    SELECT device_id, event_time, max(string_val) AS firmware
    FROM telemetry
    WHERE variable_id = 'firmware' AND event_time IS NOT NULL AND string_val IS NOT NULL
    GROUP BY ALL
), switches AS (
    SELECT DISTINCT device_id, event_time::DATE AS event_date, true AS has_switched
    FROM reports
    QUALIFY firmware <> lag(firmware) OVER (PARTITION BY device_id ORDER BY event_time)
), days AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE
           AS event_date
    FROM telemetry
    WHERE event_time >= '2001-01-01' AND event_time < '2027-01-04'
)
SELECT d.event_date, firmware, count(*) AS devices, count(has_switched) AS switched
FROM (SELECT * FROM (SELECT DISTINCT device_id FROM reports), days) AS d
LEFT JOIN switches USING (device_id, event_date)
ASOF JOIN reports AS r ON r.device_id = d.device_id AND (d.event_date + 1)::TIMESTAMPTZ > event_time
GROUP BY ALL
