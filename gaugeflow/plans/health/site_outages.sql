-- uses: effective_settings
WITH device_hours AS (
    SELECT DISTINCT device_id,
           TIMESTAMPTZ '2025-12-24 00:00:00Z' + to_hours(unnest(range(240))) AS hour_start
    FROM device_settings
), heard AS (
    SELECT DISTINCT device_id, date_trunc('hour', event_time) AS hour_start, true AS spoke
    FROM telemetry
), dark AS (
    SELECT site_id, d.hour_start, count(*) - count(spoke) AS silent
    FROM device_hours AS d
    LEFT JOIN heard USING (device_id, hour_start)
    ASOF JOIN effective_settings AS s ON s.device_id = d.device_id AND d.hour_start >= valid_from
    WHERE enabled AND site_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND 5 * silent >= 4 * count(*)
)
SELECT site_id, min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
       count(*) AS dark_hours, max(silent) AS max_silent
FROM (
    SELECT *,
           hour_start - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY hour_start))
               AS run
    FROM dark
)
GROUP BY site_id, run
