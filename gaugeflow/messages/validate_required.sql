-- uses: log_readings
SELECT log_offset,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN NOT list_has_all(json_keys(document), ['device_id', 'event_time', 'variable_id'])
            THEN 'missing_field'
            WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
FROM log_readings
