WITH ids AS (
    SELECT device_id FROM telemetry WHERE device_id IS NOT NULL
    UNION SELECT device_id FROM device_settings
), matched AS (
    SELECT device_id, device_id IN (SELECT device_id FROM device_settings) AS registered,
           (SELECT min(s.device_id) FROM device_settings AS s
            WHERE lower(trim(s.device_id, ' ')) = lower(trim(ids.device_id, ' '))) AS alike
    FROM ids
), reported AS (
    SELECT device_id, count(*) AS n, min(event_time) AS first_time, max(event_time) AS last_time
    FROM telemetry GROUP BY ALL
)
SELECT device_id,
       CASE WHEN registered THEN if(n IS NULL, 'never_reported', 'ok')
            ELSE if(alike IS NULL, 'unregistered', 'misspelled') END AS verdict,
       if(registered, device_id, alike) AS registered_as, coalesce(n, 0) AS row_count,
       first_time, last_time
FROM matched LEFT JOIN reported USING (device_id)
