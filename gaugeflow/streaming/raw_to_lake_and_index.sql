-- uses: raw_readings
SELECT device_id, variable_id, event_time::DATE AS event_date, count(*) AS lake_rows,
       count(*) FILTER (device_id IS NOT NULL AND event_time IS NOT NULL) AS index_rows,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(double_val) THEN double_val END AS number FROM raw_readings)
GROUP BY ALL
