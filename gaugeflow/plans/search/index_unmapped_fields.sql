SELECT index_name, e.key AS field_name,
       CASE WHEN e.type = 'VARCHAR' THEN 'string'
            WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(e.type) END AS json_type,
       count(*) AS occurrences
FROM index_docs, json_each(CASE WHEN try(json_type(document)) = 'OBJECT' THEN document END) AS e
WHERE e.key NOT IN ('device_id', 'event_time', 'variable_id', 'string_val', 'double_val')
GROUP BY ALL
