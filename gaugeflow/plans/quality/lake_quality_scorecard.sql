-- uses: usable_ranges
SELECT event_time::DATE AS event_date, variable_id, count(*) AS row_count,
       count(*) FILTER (device_id IS NULL) AS no_device,
       count(*) FILTER (string_val IS NULL) AS no_value,
       count(*) FILTER (string_val IS NOT NULL AND double_val IS NULL) AS not_numeric,
       count(*) FILTER (NOT isfinite(double_val)) AS not_finite,
       count(*) FILTER (isfinite(double_val) AND double_val NOT BETWEEN min_value AND max_value)
           AS out_of_range,
       count(*) - count(DISTINCT (device_id, event_time, string_val, double_val)) AS surplus
FROM telemetry LEFT JOIN usable_ranges USING (variable_id)
GROUP BY ALL
