-- uses: raw_envelopes
SELECT hour_start, records, payload_bytes, timed,
       lags[(50 * timed + 99) // 100] AS p50_lag_ms,
       lags[(95 * timed + 99) // 100] AS p95_lag_ms,
       lags[(99 * timed + 99) // 100] AS p99_lag_ms, late, early
FROM (
    SELECT date_trunc('hour', log_time) AS hour_start, count(*) AS records,
           sum(payload_bytes)::BIGINT AS payload_bytes, count(lag_ms) AS timed,
           list(lag_ms ORDER BY lag_ms NULLS LAST) AS lags,
           count(*) FILTER (lag_ms > 3600000) AS late, count(*) FILTER (lag_ms < 0) AS early
    FROM (SELECT *, epoch_ms(date_trunc('millisecond', log_time))
                    - epoch_ms(date_trunc('millisecond', event_time)) AS lag_ms
          FROM raw_envelopes)
    GROUP BY ALL
)
