-- uses: points, keyed_log_readings
WITH baselines AS (
    SELECT device_id, variable_id, block, median_value, median(abs(value - median_value)) AS mad
    FROM (SELECT *, hour(event_time) // 3 AS block,
                 median(value) OVER (PARTITION BY device_id, variable_id, block) AS median_value
          FROM points)
    GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT log_offset, device_id, variable_id, event_time, double_val, median_value, mad,
       0.6745 * (double_val - median_value) / mad AS score
FROM keyed_log_readings JOIN baselines USING (device_id, variable_id)
WHERE hour(event_time) // 3 = block AND isfinite(double_val) AND mad > 0 AND abs(score) > 5
