-- uses: points
SELECT device_id, variable_id, event_time, value,
       row_number() OVER (chart_column ORDER BY event_time) = 1 AS is_first,
       row_number() OVER (chart_column ORDER BY event_time DESC) = 1 AS is_last,
       row_number() OVER (chart_column ORDER BY value, event_time) = 1 AS is_min,
       row_number() OVER (chart_column ORDER BY value DESC, event_time) = 1 AS is_max
FROM points
WINDOW chart_column AS (
    PARTITION BY device_id, variable_id, time_bucket(INTERVAL 6 HOURS, event_time))
QUALIFY is_first OR is_last OR is_min OR is_max
