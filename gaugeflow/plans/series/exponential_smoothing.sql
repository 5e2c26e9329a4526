-- The recurrence written out: every earlier point's share, decayed until the present one.
-- uses: points
WITH shares AS (
    SELECT *, epoch_us(event_time) AS moment,
           value * coalesce(1 - pow(0.5, (epoch_us(event_time)
                                          - lag(epoch_us(event_time)) OVER along) / 7.2e9), 1)
                                              AS part
    FROM points
    WINDOW along AS (PARTITION BY device_id, variable_id ORDER BY event_time)
)
SELECT p.device_id, p.variable_id, p.event_time, p.value,
       sum(e.part * pow(0.5, (p.moment - e.moment) / 7.2e9)) AS smoothed
FROM shares AS p
JOIN shares AS e
    ON e.device_id = p.device_id AND e.variable_id = p.variable_id AND e.moment <= p.moment
GROUP BY ALL
