-- uses: raw_envelopes, raw_readings
WITH active_days AS (
    SELECT *, lag(log_date) OVER (PARTITION BY device_id ORDER BY log_date) AS previous_date
    FROM (SELECT DISTINCT device_id, log_time::DATE AS log_date FROM raw_envelopes)
), daily AS (
    SELECT device_id, log_time::DATE AS day, variable_id,
           string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS types
    FROM raw_readings
    WHERE json_type <> 'null'
    GROUP BY ALL
)
SELECT a.device_id, log_date, v.variable_id, previous_date,
       CASE WHEN o.types IS NULL THEN 'added' WHEN n.types IS NULL THEN 'removed'
            ELSE 'retyped' END AS change,
       o.types AS old_types, n.types AS new_types
FROM active_days AS a
JOIN (SELECT DISTINCT device_id, variable_id FROM daily) AS v ON v.device_id = a.device_id
LEFT JOIN daily AS o
       ON o.device_id = a.device_id AND o.variable_id = v.variable_id AND o.day = previous_date
LEFT JOIN daily AS n
       ON n.device_id = a.device_id AND n.variable_id = v.variable_id AND n.day = log_date
WHERE previous_date IS NOT NULL AND o.types IS DISTINCT FROM n.types
