-- uses: measurements
SELECT if(device IS NULL, 'fleet', 'device')
           || CASE WHEN in_hour IS NOT NULL THEN '_hour' WHEN in_day IS NOT NULL THEN '_day'
                   ELSE '_all' END AS level,
       variable_id, device AS device_id, coalesce(in_hour, in_day) AS period_start,
       count(DISTINCT sender) AS devices, count(*) AS readings, min(double_val) AS min_value,
       max(double_val) AS max_value, avg(double_val) AS mean_value
FROM (
    SELECT variable_id, device_id AS device, device_id AS sender, double_val,
           date_trunc('hour', event_time) AS in_hour, date_trunc('day', event_time) AS in_day
    FROM measurements
)
GROUP BY variable_id, GROUPING SETS ((device, in_day), (device), (in_hour), (in_day), ())
