-- uses: log_readings, untimely_records
WITH timely AS (
    SELECT * FROM log_readings ANTI JOIN untimely_records USING (log_offset)
    WHERE variable_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(double_val)
)
SELECT variable_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings,
       min(double_val) AS min_value, max(double_val) AS max_value, avg(double_val) AS mean_value
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(15 * unnest(range(4)))
                  AS window_start
    FROM timely
)
WHERE window_start + INTERVAL 4 HOURS <= (SELECT max(event_time) FROM timely)
GROUP BY ALL
