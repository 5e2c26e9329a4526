-- uses: raw_readings
SELECT wire_time::DATE AS event_date, count(*) AS staged_rows,
       count(*) FILTER (
           device_id IS NULL OR wire_time IS NULL
           OR wire_time NOT BETWEEN log_time - INTERVAL 168 HOURS AND log_time + INTERVAL 168 HOURS
       ) AS suspect_rows,
       100 * suspect_rows <= staged_rows AS published,
       if(published, staged_rows, 0) AS visible_rows
FROM raw_readings
GROUP BY event_date
