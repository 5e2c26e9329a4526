-- uses: effective_settings
WITH expected AS (
    SELECT d.device_id, event_date, round(interval_seconds * 1000)::BIGINT * 1000 AS slot
    FROM (SELECT DISTINCT device_id, DATE '2025-12-24' + unnest(range(10))::INT AS event_date
          FROM device_settings) AS d
    ASOF JOIN effective_settings AS s
      ON s.device_id = d.device_id AND event_date::TIMESTAMPTZ >= valid_from
    WHERE enabled AND interval_seconds BETWEEN 0.001 AND 86400
)
SELECT e.device_id, event_date, (86400000000 + slot - 1) // slot AS expected_slots,
       count(DISTINCT epoch_us(event_time) % 86400000000 // slot) AS filled_slots,
       filled_slots / expected_slots AS availability
FROM expected AS e
LEFT JOIN telemetry AS t ON t.device_id = e.device_id AND event_time::DATE = event_date
GROUP BY e.device_id, event_date, slot
