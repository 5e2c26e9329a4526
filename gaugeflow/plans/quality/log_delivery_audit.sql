-- uses: log_readings, document_fields
WITH sent AS (
    SELECT device_id, variable_id, date_trunc('millisecond', event_time) AS time,
           min(log_time) AS arrival
    FROM log_readings
    WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT DISTINCT device_id, variable_id, date_trunc('millisecond', event_time) AS time, 1 AS lake
    FROM telemetry
), indexed AS (
    SELECT DISTINCT device_id, variable_id, event_time AS time, 1 AS found FROM document_fields
)
SELECT date_trunc('hour', arrival) AS hour_start, count(*) AS readings, count(lake) AS in_lake,
       count(found) AS in_indexes, count(*) FILTER (lake IS NULL AND found IS NULL) AS in_neither
FROM sent
LEFT JOIN stored USING (device_id, variable_id, time)
LEFT JOIN indexed USING (device_id, variable_id, time)
GROUP BY ALL
