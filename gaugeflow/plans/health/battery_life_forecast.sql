-- uses: points
WITH levels AS (
    SELECT *, (epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2026-01-03 00:00:00Z')) / 8.64e10 AS t,
           coalesce(value - lag(value) OVER (PARTITION BY device_id ORDER BY event_time) > 20, true)
               AS starts_cycle
    FROM points
    WHERE variable_id = 'battery' AND value BETWEEN 0 AND 100 AND t >= -30 AND t < 0
)
SELECT device_id, min(event_time) AS cycle_start, count(*) AS points,
       if(min(value) = max(value), 0, regr_slope(value, t)) AS slope_per_day,
       regr_intercept(value, t) AS level_now,
       CASE WHEN level_now <= 15 THEN 0 WHEN slope_per_day < 0 THEN (15 - level_now) / slope_per_day
       END AS days_left
FROM (SELECT * FROM levels
      QUALIFY event_time >= max(event_time) FILTER (starts_cycle) OVER (PARTITION BY device_id))
GROUP BY device_id
HAVING count(*) >= 5
