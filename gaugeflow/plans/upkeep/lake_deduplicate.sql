SELECT device_id, event_time, variable_id, string_val, double_val,
       count(*) OVER same_key AS copies,
       count(DISTINCT (string_val, double_val)) OVER same_key > 1 AS conflicting
FROM telemetry
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL AND event_time IS NOT NULL
WINDOW same_key AS (PARTITION BY device_id, variable_id, event_time)
QUALIFY row_number() OVER (same_key ORDER BY coalesce(isfinite(double_val), false) DESC,
                           double_val DESC NULLS LAST, string_val DESC NULLS LAST) = 1
