SELECT device_id, event_time, variable_id, string_val, double_val
FROM telemetry
WHERE event_time >= '2025-12-31 18:00:00Z' AND event_time < '2026-01-01 23:00:00Z'
  AND variable_id IN ('temperature', 'co2', 'status')
  AND try(make_date(year, month, day)) BETWEEN '2025-12-30' AND '2026-01-02'
