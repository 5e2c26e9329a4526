-- One value per series and time.
-- uses: measurements
SELECT device_id, variable_id, event_time, max(double_val) AS value
FROM measurements
GROUP BY ALL
