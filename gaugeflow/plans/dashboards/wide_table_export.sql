SELECT device_id, event_time,
       max(number) FILTER (variable_id = 'temperature') AS temperature,
       max(number) FILTER (variable_id = 'humidity') AS humidity,
       max(number) FILTER (variable_id = 'pressure') AS pressure,
       max(number) FILTER (variable_id = 'power') AS power,
       max(number) FILTER (variable_id = 'co2') AS co2,
       max(string_val) FILTER (variable_id = 'status') AS status,
       count(DISTINCT variable_id) FILTER (
           variable_id NOT IN ('temperature', 'humidity', 'pressure', 'power', 'co2', 'status')
       ) AS other_variables
FROM (SELECT *, CASE WHEN isfinite(double_val) THEN double_val END AS number FROM telemetry)
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
