-- uses: points
SELECT device_id, variable_id, min(event_time) AS start_time, max(event_time) AS end_time, value,
       count(*) AS points, bool_or(is_last) AS ongoing
FROM (
    SELECT *, lead(event_time) OVER along IS NULL AS is_last,
           row_number() OVER along - row_number() OVER (
               PARTITION BY device_id, variable_id, value ORDER BY event_time) AS run
    FROM points
    WINDOW along AS (PARTITION BY device_id, variable_id ORDER BY event_time)
)
GROUP BY device_id, variable_id, value, run
HAVING count(*) >= 5 AND end_time >= start_time + INTERVAL 2 HOURS
