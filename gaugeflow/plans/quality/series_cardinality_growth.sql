WITH series AS (
    SELECT device_id, variable_id, min(event_time)::DATE AS event_date,
           max(event_time)::DATE AS last_date
    FROM (SELECT *, event_time >= '2001-01-01' AND event_time < '2027-01-04' AS plausible
          FROM telemetry
          WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
          QUALIFY plausible = bool_or(plausible) OVER (PARTITION BY device_id, variable_id))
    GROUP BY ALL
)
SELECT event_date, count(*) AS new_series, count(*) FILTER (last_date = event_date) AS short_lived,
       count(DISTINCT device_id) AS devices,
       first(device_id ORDER BY of_device DESC, device_id) AS top_device_id,
       max(of_device) AS top_device_series
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, device_id) AS of_device FROM series)
GROUP BY ALL
