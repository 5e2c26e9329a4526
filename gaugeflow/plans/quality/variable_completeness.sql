-- uses: effective_settings
WITH wanted AS (
    SELECT DISTINCT m.device_id, event_time, lower(trim(unnest(variables), ' ')) AS variable_id
    FROM (SELECT DISTINCT device_id, event_time FROM telemetry) AS m
    ASOF JOIN effective_settings AS s ON s.device_id = m.device_id AND event_time >= valid_from
), carried AS (
    SELECT DISTINCT device_id, event_time, variable_id, true AS found
    FROM telemetry WHERE string_val IS NOT NULL
)
SELECT device_id, event_time::DATE AS event_date, variable_id, count(*) AS expected,
       count(found) AS delivered
FROM wanted LEFT JOIN carried USING (device_id, event_time, variable_id)
WHERE variable_id <> ''
GROUP BY ALL
HAVING delivered < expected
