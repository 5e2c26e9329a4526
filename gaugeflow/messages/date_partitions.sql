-- uses: log_readings
SELECT log_offset, event_time, year(event_time)::INT AS year, month(event_time)::INT AS month,
       day(event_time)::INT AS day
FROM log_readings
