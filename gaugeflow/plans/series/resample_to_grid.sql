-- uses: points
WITH grid AS (
    SELECT DISTINCT device_id, variable_id,
           time_bucket(INTERVAL 30 MINUTES, event_time) + to_minutes(30 * unnest(range(8)))
               AS grid_time
    FROM points
)
SELECT g.*, b.value AS held_value,
       if(a.event_time = b.event_time, b.value,
          b.value + (a.value - b.value) * (epoch_us(grid_time) - epoch_us(b.event_time))
                    / (epoch_us(a.event_time) - epoch_us(b.event_time))) AS linear_value
FROM grid AS g
ASOF JOIN points AS b
  ON b.device_id = g.device_id AND b.variable_id = g.variable_id AND grid_time >= b.event_time
ASOF JOIN points AS a
  ON a.device_id = g.device_id AND a.variable_id = g.variable_id AND grid_time <= a.event_time
WHERE a.event_time <= b.event_time + INTERVAL 3 HOURS
