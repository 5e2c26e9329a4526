-- uses: raw_envelopes
SELECT device_id, last_heard, last_heard + INTERVAL 3 HOURS AS alert_time,
       lead(last_heard) OVER (PARTITION BY device_id ORDER BY last_heard) AS back_at
FROM (SELECT DISTINCT device_id, log_time AS last_heard
       FROM raw_envelopes WHERE device_id IS NOT NULL)
QUALIFY coalesce(back_at, (SELECT max(log_time) FROM raw_messages)) > alert_time
