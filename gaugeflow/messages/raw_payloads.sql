-- Raw records with their text. DuckDB decodes a bad byte as '?', so real ones are set aside first.
SELECT *, coalesce(try(json_type(payload)) = 'OBJECT', false) AS is_object
FROM (
    SELECT log_offset, log_time, coalesce(octet_length(value), 0) AS payload_bytes,
           translate(decode(replace(value::VARCHAR, '?', '\xEE\x80\x80')::BLOB, 'replace'),
                     '?' || chr(57344), chr(65533) || '?') AS payload
    FROM raw_messages
)
