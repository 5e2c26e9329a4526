-- uses: raw_envelopes
WITH timed AS (
    SELECT device_id, log_offset, epoch_ms(date_trunc('millisecond', event_time)) AS sent,
           epoch_ms(date_trunc('millisecond', log_time)) - sent AS lag_ms
    FROM raw_envelopes
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT device_id, count(*) AS messages,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
       CASE WHEN median_lag_ms < -60000 THEN 'ahead' WHEN median_lag_ms > 60000 THEN 'behind'
            ELSE 'ok' END AS clock,
       count(*) FILTER (step > 0) AS back_steps, greatest(max(step), 0) AS max_back_step_ms
FROM (SELECT *, lag(sent) OVER (PARTITION BY device_id ORDER BY log_offset) - sent AS step
       FROM timed)
GROUP BY device_id
