-- uses: status_reports
SELECT device_id, min(event_time) AS start_time, max(event_time) AS last_time, status,
       count(*) AS reports,
       last(CASE WHEN followed THEN next_time END ORDER BY event_time) AS end_time,
       last(CASE WHEN followed THEN next_status END ORDER BY event_time) AS next_status
FROM (
    SELECT *, next_time <= event_time + INTERVAL 3 HOURS AS followed,
           count(*) FILTER (status <> previous_status
               OR event_time > previous_time + INTERVAL 3 HOURS)
               OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM status_reports
)
GROUP BY device_id, run, status
