WITH arrays AS (
    SELECT DISTINCT device_id, event_time, string_val FROM telemetry
    WHERE variable_id = 'vibration' AND device_id IS NOT NULL AND event_time IS NOT NULL
), samples AS (
    SELECT device_id, event_time::DATE AS event_date, try_cast(e.value ->> '$' AS DOUBLE) AS x
    FROM arrays, json_each(CASE WHEN try(json_type(string_val)) = 'ARRAY' THEN string_val END) AS e
), levels AS (
    SELECT device_id, event_date, count(*) AS samples, sqrt(avg(x * x)) AS rms, max(abs(x)) AS peak
    FROM samples WHERE isfinite(x) GROUP BY ALL
)
SELECT *, peak / nullif(rms, 0) AS crest_factor,
       rms / nullif((
           SELECT avg(earlier.rms) FROM levels AS earlier
           WHERE earlier.device_id = levels.device_id
             AND levels.event_date - earlier.event_date BETWEEN 1 AND 7
       ), 0) AS relative_rms
FROM levels
