-- uses: log_readings, validate_required
SELECT log_offset, time_text, 'iot-data-' || replace(time_text[:10], '-', '_') AS index_name
FROM log_readings JOIN validate_required USING (log_offset)
WHERE reject_reason IS NULL
