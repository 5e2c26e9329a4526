-- uses: points, usable_ranges
WITH sided AS (
    SELECT *, CASE WHEN value < min_value THEN 'low' WHEN value > max_value THEN 'high'
                   ELSE 'normal' END AS side
    FROM points JOIN usable_ranges USING (variable_id)
), marked AS (
    SELECT *, side <> lag(side) OVER along
              OR event_time > lag(event_time) OVER along + INTERVAL 3 HOURS AS breaks,
           min(event_time) FILTER (side = 'normal')
               OVER (along ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery
    FROM sided
    WINDOW along AS (PARTITION BY device_id, variable_id ORDER BY event_time)
)
SELECT device_id, variable_id, min(event_time) AS start_time, max(event_time) AS end_time, side,
       count(*) AS points, if(side = 'low', min(value), max(value)) AS worst_value,
       min(recovery) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (breaks)
                  OVER (PARTITION BY device_id, variable_id ORDER BY event_time) AS episode
    FROM marked
)
WHERE side <> 'normal'
GROUP BY device_id, variable_id, episode, side
