-- The typed fields of every indexed document.
SELECT doc_id, index_name, document,
       document ->> 'device_id' AS device_id,
       document ->> 'event_time' AS time_text,
       CASE WHEN json_type(document, '$.event_time') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamptz(try_cast(time_text AS BIGINT) * 1000)
            WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN date_trunc('millisecond', try_cast(
                regexp_replace(time_text, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)) END AS event_time,
       document ->> 'variable_id' AS variable_id,
       document ->> 'string_val' AS string_val,
       if(json_type(document, '$.string_val') = 'NULL', 'null', string_val) AS string_term,
       CASE WHEN json_type(document, '$.double_val') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'double_val' AS DOUBLE) END AS double_val
FROM index_docs
