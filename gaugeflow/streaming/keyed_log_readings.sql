-- The log's readings that name their device, variable and time.
-- uses: log_readings
SELECT * FROM log_readings
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
