-- uses: measurements, effective_settings
SELECT site_id, variable_id, hour_start, count(*) AS devices, sum(n)::BIGINT AS readings,
       min(low) AS min_value, max(high) AS max_value, avg(mean) AS mean_value
FROM (
    SELECT site_id, variable_id, date_trunc('hour', event_time) AS hour_start, m.device_id,
           count(*) AS n, min(double_val) AS low, max(double_val) AS high, avg(double_val) AS mean
    FROM measurements AS m
    ASOF LEFT JOIN effective_settings AS s ON s.device_id = m.device_id AND event_time >= valid_from
    GROUP BY ALL
)
GROUP BY ALL
