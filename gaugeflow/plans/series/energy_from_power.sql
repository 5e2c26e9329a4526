-- uses: points
WITH spans AS (
    SELECT device_id, value, event_time AS start_time,
           least(lead(event_time, 1, event_time) OVER (PARTITION BY device_id ORDER BY event_time),
                 event_time + INTERVAL 3 HOURS) AS end_time
    FROM points
    WHERE variable_id = 'power' AND value >= 0
), pieces AS (
    SELECT *, (epoch_us(least(end_time, (event_date + 1)::TIMESTAMPTZ))
               - epoch_us(greatest(start_time, event_date::TIMESTAMPTZ))) / 1e6 AS held
    FROM (SELECT *, start_time::DATE + unnest([0, 1]) AS event_date FROM spans)
)
SELECT device_id, event_date, sum(held) AS covered_seconds,
       sum(value * held) / 3600000 AS energy_kwh, sum(value * held) / sum(held) AS mean_watts
FROM pieces
WHERE held > 0
GROUP BY ALL
