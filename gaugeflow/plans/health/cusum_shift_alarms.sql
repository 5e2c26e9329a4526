-- uses: points
WITH RECURSIVE hourly AS (
    SELECT device_id, date_trunc('hour', event_time) AS hour_start, avg(value) AS x
    FROM points WHERE variable_id = 'humidity' AND value BETWEEN 0 AND 100
    GROUP BY ALL
), baselines AS (
    SELECT device_id, avg(x) AS m, stddev_samp(x) AS s FROM hourly
    WHERE hour_start::DATE BETWEEN '2025-12-24' AND '2025-12-26'
    GROUP BY ALL HAVING count(*) >= 12 AND min(x) < max(x)
), watched AS MATERIALIZED (
    SELECT device_id, hour_start, m, (x - m) / s AS z,
           row_number() OVER (PARTITION BY device_id ORDER BY hour_start) AS step
    FROM hourly JOIN baselines USING (device_id)
    WHERE hour_start >= '2025-12-27 00:00:00Z'
), chart AS (
    SELECT device_id, 0::BIGINT AS step, 0::DOUBLE AS up, 0::DOUBLE AS down FROM baselines
    UNION ALL
    SELECT w.device_id, w.step, greatest(0, if(greatest(up, down) > 8, 0, up) + z - 1),
           greatest(0, if(greatest(up, down) > 8, 0, down) - z - 1)
    FROM chart AS c JOIN watched AS w ON w.device_id = c.device_id AND w.step = c.step + 1
)
SELECT device_id, hour_start, if(up > 8, 'up', 'down') AS direction,
       greatest(up, down) AS statistic, m AS baseline_mean
FROM chart JOIN watched USING (device_id, step)
WHERE statistic > 8
