-- uses: keyed_log_readings
SELECT date_trunc('hour', key_arrival) AS hour_start,
       count(*) FILTER (of_key = 1) AS readings,
       count(*) FILTER (of_version > 1) AS copies,
       count(*) FILTER (of_version = 1 AND of_key > 1) AS corrections,
       max(epoch_us(log_time) - epoch_us(version_arrival)) / 1e6 AS max_copy_delay_seconds,
       max(epoch_us(version_arrival) - epoch_us(key_arrival)) / 1e6 AS max_correction_delay_seconds
FROM (
    SELECT log_time, row_number() OVER same_key AS of_key,
           row_number() OVER same_version AS of_version, min(log_time) OVER same_key AS key_arrival,
           min(log_time) OVER same_version AS version_arrival
    FROM keyed_log_readings
    WINDOW same_key AS (PARTITION BY device_id, variable_id, event_time ORDER BY log_offset),
           same_version AS (PARTITION BY device_id, variable_id, event_time, string_val, double_val
                            ORDER BY log_offset)
)
GROUP BY ALL
