-- uses: keyed_log_readings
WITH timely AS (
    SELECT * FROM keyed_log_readings
    WHERE event_time BETWEEN log_time - INTERVAL 24 HOURS AND log_time + INTERVAL 1 HOUR
), pairs AS MATERIALIZED (
    SELECT DISTINCT device_id, event_time, t.double_val AS temperature, h.double_val AS humidity
    FROM timely AS t JOIN timely AS h USING (device_id, event_time)
    WHERE t.variable_id = 'temperature' AND t.double_val BETWEEN -45 AND 60
      AND h.variable_id = 'humidity' AND h.double_val BETWEEN 1 AND 100
)
SELECT * EXCLUDE (g), 243.12 * g / (17.62 - g) AS dew_point
FROM (SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS g FROM pairs)
