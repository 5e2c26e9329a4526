-- The alert state stepped through reading by reading; streak counts those that contradict it.
-- uses: keyed_log_readings, usable_ranges
WITH RECURSIVE taken AS (
    SELECT *, double_val NOT BETWEEN min_value AND max_value AS outside
    FROM keyed_log_readings JOIN usable_ranges USING (variable_id)
    WHERE isfinite(double_val)
      AND event_time BETWEEN log_time - INTERVAL 1 HOUR AND log_time + INTERVAL 1 HOUR
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY device_id, variable_id ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), numbered AS MATERIALIZED (
    SELECT log_offset, device_id, variable_id, event_time, double_val, outside,
           row_number() OVER (PARTITION BY device_id, variable_id ORDER BY log_offset) AS step
    FROM taken
), states AS (
    SELECT DISTINCT device_id, variable_id, 0::BIGINT AS step, false AS raised, 0 AS streak
    FROM numbered
    UNION ALL
    SELECT n.device_id, n.variable_id, n.step, if(streak = 1, outside, raised),
           if(outside = raised, 0, streak % 2 + 1)
    FROM states AS s
    JOIN numbered AS n
      ON n.device_id = s.device_id AND n.variable_id = s.variable_id AND n.step = s.step + 1
)
SELECT log_offset, device_id, variable_id, event_time, double_val,
       if(raised, 'raised', 'cleared') AS alert
FROM states JOIN numbered USING (device_id, variable_id, step)
WHERE streak = 2
