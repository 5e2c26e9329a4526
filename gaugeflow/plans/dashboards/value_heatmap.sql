-- uses: usable_ranges
SELECT *, readings / sum(readings) OVER (PARTITION BY variable_id, hour_start) AS share
FROM (
    SELECT variable_id, date_trunc('hour', event_time) AS hour_start,
           CASE WHEN double_val < min_value THEN -1 WHEN double_val > max_value THEN 20
                ELSE least(19, floor(20 * (double_val - min_value) / (max_value - min_value)))
           END::INT AS bin,
           count(*) AS readings
    FROM telemetry JOIN usable_ranges USING (variable_id)
    WHERE event_time IS NOT NULL AND isfinite(double_val)
    GROUP BY ALL
)
