-- uses: raw_envelopes
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS messages, sum(variables)::BIGINT AS readings
FROM (
    SELECT *, count(*) FILTER (event_time > previous_time + INTERVAL 3 HOURS)
                  OVER (PARTITION BY device_id ORDER BY event_time) AS number
    FROM (SELECT *, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
           AS previous_time
          FROM raw_envelopes WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
)
GROUP BY device_id, number
