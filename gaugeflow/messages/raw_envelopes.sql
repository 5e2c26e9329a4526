-- One row per raw record, with the device and the time of its message.
-- uses: raw_payloads, raw_entries
SELECT p.*, device_id, time_text, coalesce(variables, 0)::BIGINT AS variables,
       CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN try_cast(
                regexp_replace(time_text, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS event_time
FROM raw_payloads AS p
LEFT JOIN (
    SELECT log_offset, count_if(is_variable) AS variables,
           last(string_val ORDER BY position) FILTER (variable_id = 'device_id') AS device_id,
           last(string_val ORDER BY position) FILTER (variable_id = 'timestamp') AS time_text
    FROM raw_entries
    GROUP BY log_offset
) USING (log_offset)
