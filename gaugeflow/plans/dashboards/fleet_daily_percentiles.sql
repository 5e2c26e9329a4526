SELECT variable_id, event_time::DATE AS event_date, count(*) AS readings,
       quantile_cont(double_val, 0.05) AS p05, quantile_cont(double_val, 0.5) AS p50,
       quantile_cont(double_val, 0.95) AS p95, quantile_cont(double_val, 0.99) AS p99
FROM telemetry
WHERE variable_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(double_val)
GROUP BY ALL
