-- uses: points
SELECT *, count(*) OVER recent AS window_points, avg(value) OVER recent AS moving_mean,
       min(value) OVER recent AS moving_min, max(value) OVER recent AS moving_max,
       (value - lag(value) OVER along)
           / ((epoch_us(event_time) - lag(epoch_us(event_time)) OVER along) / 3.6e9)
               AS change_per_hour
FROM points
WINDOW along AS (PARTITION BY device_id, variable_id ORDER BY epoch_us(event_time)),
       recent AS (along RANGE BETWEEN 21599999999 PRECEDING AND CURRENT ROW)
