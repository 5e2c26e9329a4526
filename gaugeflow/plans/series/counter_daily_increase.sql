-- uses: points
SELECT device_id, event_time::DATE AS event_date, count(*) AS step_count,
       count(*) FILTER (value < previous_value) AS resets,
       sum(if(value < previous_value, value, value - previous_value)) AS increase
FROM (
    SELECT *, lag(value) OVER along AS previous_value, lag(event_time) OVER along AS previous_time
    FROM points WHERE variable_id = 'energy'
    WINDOW along AS (PARTITION BY device_id ORDER BY event_time)
)
WHERE event_time <= previous_time + INTERVAL 24 HOURS
GROUP BY ALL
