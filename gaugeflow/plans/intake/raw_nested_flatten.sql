-- uses: raw_readings
WITH RECURSIVE nodes AS (
    SELECT log_offset, device_id, event_time, variable_id AS path, string_val AS node,
           upper(json_type) AS kind
    FROM raw_readings
    WHERE json_type IN ('object', 'array')
    UNION ALL
    SELECT log_offset, device_id, event_time,
           n.path || if(kind = 'ARRAY', '[' || e.key || ']', '.' || e.key), e.value::VARCHAR, e.type
    FROM nodes AS n, json_each(CASE WHEN kind IN ('OBJECT', 'ARRAY') THEN node END) AS e
)
SELECT log_offset, device_id, event_time, path, node ->> '$' AS string_val,
       try_cast(regexp_replace(trim(string_val), '([0-9.])[dDfF]$', '\1') AS DOUBLE) AS double_val
FROM nodes
WHERE kind NOT IN ('OBJECT', 'ARRAY') OR node IN ('{}', '[]')
