-- uses: points
WITH RECURSIVE clipping AS (
    SELECT device_id, variable_id, count(*) AS size, 0 AS passes, list(value) AS remaining
    FROM points GROUP BY ALL HAVING count(*) >= 20
    UNION ALL
    SELECT device_id, variable_id, size, passes + 1, inside
    FROM (
        SELECT *, list_filter(remaining, lambda v: abs(v - mean) <= 3 * deviation + 1e-9) AS inside
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation
              FROM clipping)
    )
    WHERE len(inside) < len(remaining)
)
SELECT device_id, variable_id, size AS points, len(remaining) AS kept, passes AS rounds,
       list_avg(remaining) AS mean_value,
       mean_value - 3 * list_stddev_pop(remaining) AS lower_limit,
       mean_value + 3 * list_stddev_pop(remaining) AS upper_limit
FROM clipping
QUALIFY passes = max(passes) OVER (PARTITION BY device_id, variable_id)
