SELECT device_id, variable_id, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count,
       count(number) AS readings, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value,
       last(string_val ORDER BY event_time, string_val) FILTER (string_val IS NOT NULL) AS last_text
FROM (SELECT *, CASE WHEN isfinite(double_val) THEN double_val END AS number FROM telemetry)
WHERE event_time < '2025-12-27 00:00:00Z'
GROUP BY ALL
