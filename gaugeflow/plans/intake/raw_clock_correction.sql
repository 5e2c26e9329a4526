-- uses: raw_envelopes, raw_readings
WITH lags AS (
    SELECT log_offset, device_id,
           epoch_ms(date_trunc('millisecond', log_time))
               - epoch_ms(date_trunc('millisecond', event_time)) AS lag_ms,
           abs(lag_ms) > 604800000 AS is_unset
    FROM raw_envelopes
), offsets AS (
    SELECT device_id, list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS offset_ms
    FROM lags WHERE NOT is_unset
    GROUP BY device_id
)
SELECT log_offset, device_id, event_time, variable_id, string_val, double_val,
       if(is_unset, log_time, event_time + to_milliseconds(offset_ms)) AS corrected_time,
       if(is_unset, 'unset_clock', 'clock_offset') AS correction
FROM raw_readings JOIN lags USING (log_offset, device_id) LEFT JOIN offsets USING (device_id)
WHERE event_time IS NOT NULL AND (is_unset OR abs(offset_ms) > 60000)
