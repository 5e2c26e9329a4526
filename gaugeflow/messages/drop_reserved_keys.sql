-- uses: raw_entries
SELECT log_offset, position, variable_id, string_val FROM raw_entries WHERE is_variable
