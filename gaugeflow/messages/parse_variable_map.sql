-- uses: raw_payloads, raw_entries
SELECT log_offset, count(variable_id)::INT AS entry_count,
       '{' || coalesce(string_agg(
           to_json(variable_id) || ':' || coalesce(to_json(string_val)::VARCHAR, 'null'),
           ',' ORDER BY position), '') || '}' AS entries
FROM raw_payloads LEFT JOIN raw_entries USING (log_offset)
WHERE is_object
GROUP BY log_offset
