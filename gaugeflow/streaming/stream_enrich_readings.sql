-- uses: keyed_log_readings, effective_settings, usable_ranges
SELECT log_offset, r.device_id, event_time, r.variable_id, double_val, site_id, v.unit,
       CASE WHEN u.variable_id IS NULL THEN 'no_range'
            WHEN double_val IS NULL OR NOT isfinite(double_val) THEN 'no_number'
            WHEN double_val < u.min_value THEN 'low'
            WHEN double_val > u.max_value THEN 'high' ELSE 'ok' END AS verdict
FROM keyed_log_readings AS r
ASOF LEFT JOIN effective_settings AS s ON s.device_id = r.device_id AND event_time >= valid_from
LEFT JOIN variable_ranges AS v ON v.variable_id = r.variable_id
LEFT JOIN usable_ranges AS u ON u.variable_id = r.variable_id
