-- One row per record of the readings log. document is null unless the payload is a JSON object.
SELECT log_offset, log_time, payload_bytes, document,
       document ->> 'device_id' AS device_id,
       document ->> 'event_time' AS time_text,
       CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN try_cast(
                regexp_replace(time_text, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS event_time,
       document ->> 'variable_id' AS variable_id,
       document ->> 'string_val' AS string_val,
       CASE WHEN json_type(document, '$.double_val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (document ->> 'double_val') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(document ->> 'double_val' AS DOUBLE) END AS double_val
FROM (
    SELECT log_offset, log_time, coalesce(octet_length(value), 0) AS payload_bytes,
           decode(value, 'replace') AS payload,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS document
    FROM reading_messages
)
