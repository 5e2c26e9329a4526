-- uses: raw_envelopes
SELECT log_offset, log_time,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN variables = 0 THEN 'no_variables'
            WHEN device_id IS NULL THEN 'no_device'
            WHEN time_text IS NULL THEN 'no_time'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason,
       device_id, payload_bytes
FROM raw_envelopes
WHERE reason IS NOT NULL
