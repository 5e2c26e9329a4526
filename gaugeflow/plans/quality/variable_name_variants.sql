SELECT variable_id,
       first_value(variable_id) OVER (PARTITION BY lower(trim(variable_id, ' '))
           ORDER BY devices DESC, row_count DESC, variable_id) AS usual_name,
       devices, row_count
FROM (
    SELECT variable_id, count(DISTINCT device_id) AS devices, count(*) AS row_count
    FROM telemetry WHERE variable_id IS NOT NULL GROUP BY ALL
)
QUALIFY variable_id <> usual_name
