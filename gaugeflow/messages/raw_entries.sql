-- Every top-level entry of every raw message.
-- uses: raw_payloads
SELECT log_offset,
       (row_number() OVER (PARTITION BY log_offset ORDER BY e.id) - 1)::INT AS position,
       e.key AS variable_id,
       CASE WHEN e.type = 'DOUBLE' THEN e.value::DOUBLE END AS fraction,
       CASE WHEN fraction <> 0 AND (abs(fraction) < 1e-3 OR abs(fraction) >= 1e7)
            THEN regexp_replace(format('{:.14E}', fraction), '(\.\d+?)0*E\+?(-?)0*', '\1E\2')
            ELSE e.value ->> '$' END AS string_val,
       CASE WHEN e.type = 'VARCHAR' THEN 'string'
            WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(e.type) END AS json_type,
       try_cast(regexp_replace(trim(string_val), '([0-9.])[dDfF]$', '\1') AS DOUBLE) AS double_val,
       e.key NOT IN ('device_id', 'timestamp') AS is_variable
FROM raw_payloads, json_each(CASE WHEN is_object THEN payload END) AS e
