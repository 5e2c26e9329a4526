-- uses: log_readings, daily_index_name
SELECT log_offset AS doc_id, index_name, document
FROM log_readings JOIN daily_index_name USING (log_offset)
