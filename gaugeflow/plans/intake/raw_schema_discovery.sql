-- uses: raw_readings
SELECT variable_id, json_type, count(*) AS occurrences, count(DISTINCT device_id) AS devices,
       count(*) FILTER (isfinite(double_val)) AS numeric_values,
       max(length(string_val))::INT AS max_length,
       min(log_time) AS first_seen, max(log_time) AS last_seen
FROM raw_readings
GROUP BY ALL
