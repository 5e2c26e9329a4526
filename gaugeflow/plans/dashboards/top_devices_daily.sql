-- uses: measurements
WITH peaks AS (
    SELECT device_id, variable_id, event_time::DATE AS event_date, max(double_val) AS peak_value,
           first(event_time ORDER BY double_val DESC, event_time) AS peak_time
    FROM measurements
    GROUP BY ALL
)
SELECT p.variable_id, p.event_date,
       row_number() OVER (PARTITION BY p.variable_id, p.event_date
                          ORDER BY p.peak_value DESC, p.device_id)::INT AS device_rank,
       p.device_id, p.peak_value, p.peak_time, b.peak_value AS previous_peak
FROM peaks AS p
LEFT JOIN peaks AS b
       ON b.device_id = p.device_id AND b.variable_id = p.variable_id
      AND b.event_date = p.event_date - 1
QUALIFY device_rank <= 10
