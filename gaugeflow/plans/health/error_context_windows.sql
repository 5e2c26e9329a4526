-- uses: status_reports, points
SELECT o.device_id, error_time, o.variable_id,
       count(value) FILTER (event_time < error_time) AS points_before,
       avg(value) FILTER (event_time < error_time) AS mean_before,
       max(value) FILTER (event_time < error_time) AS max_before,
       count(value) FILTER (event_time >= error_time) AS points_after,
       avg(value) FILTER (event_time >= error_time) AS mean_after,
       max(value) FILTER (event_time >= error_time) AS max_after
FROM (
    SELECT device_id, event_time AS error_time, unnest(['temperature', 'power']) AS variable_id
    FROM status_reports
    WHERE status = 'error' AND previous_status IS DISTINCT FROM 'error'
) AS o
LEFT JOIN points AS p
       ON p.device_id = o.device_id AND p.variable_id = o.variable_id
      AND event_time >= error_time - INTERVAL 3 HOURS AND event_time < error_time + INTERVAL 3 HOURS
GROUP BY ALL
