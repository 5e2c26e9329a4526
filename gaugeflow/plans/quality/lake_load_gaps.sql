WITH heard AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS bucket_start,
           count(DISTINCT device_id) AS devices
    FROM telemetry
    WHERE event_time >= '2001-01-01' AND event_time < '2027-01-04'
    GROUP BY ALL
), usual AS (
    SELECT strftime(bucket_start, '%H:%M') AS time_of_day, median(devices) AS usual
    FROM (SELECT *, unnest(range(devices)) FROM heard)
    GROUP BY ALL
), judged AS (
    SELECT bucket_start, coalesce(devices, 0) AS devices, usual
    FROM (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 15 MINUTES))
                 AS bucket_start FROM heard)
    LEFT JOIN heard USING (bucket_start)
    JOIN usual ON time_of_day = strftime(bucket_start, '%H:%M')
), thin AS (
    SELECT * FROM judged
    QUALIFY 3 * devices < usual AND bucket_start
        BETWEEN min(bucket_start) FILTER (3 * devices >= usual) OVER ()
            AND max(bucket_start) FILTER (3 * devices >= usual) OVER ()
)
SELECT min(bucket_start) AS gap_start, max(bucket_start) + INTERVAL 15 MINUTES AS gap_end,
       avg(devices) AS mean_devices, avg(usual) AS usual_devices
FROM (SELECT *, bucket_start - to_minutes(15 * row_number() OVER (ORDER BY bucket_start)) AS run
      FROM thin)
GROUP BY run
