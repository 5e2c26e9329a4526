-- uses: raw_readings
SELECT log_offset, device_id,
       CASE time_source
           WHEN 'epoch_seconds' THEN make_timestamptz(time_text::BIGINT * 1000000)
           WHEN 'epoch_millis' THEN make_timestamptz(time_text::BIGINT * 1000)
           ELSE log_time END AS event_time,
       variable_id, string_val, double_val, time_source
FROM (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{10}') THEN 'epoch_seconds'
                   WHEN regexp_full_match(time_text, '\d{13}') THEN 'epoch_millis'
                   ELSE 'arrival' END AS time_source
    FROM raw_readings
    WHERE device_id IS NOT NULL AND event_time IS NULL
)
