-- uses: points, effective_settings
WITH located AS (
    SELECT site_id, hour_start::DATE AS event_date, hour_start, h.device_id, watts
    FROM (SELECT device_id, date_trunc('hour', event_time) AS hour_start, avg(value) AS watts
          FROM points WHERE variable_id = 'power' AND value > 0 GROUP BY ALL) AS h
    ASOF JOIN effective_settings AS s ON s.device_id = h.device_id AND hour_start >= valid_from
), together AS (
    SELECT site_id, event_date, hour_start AS peak_hour, sum(watts) AS peak_watts
    FROM located
    GROUP BY site_id, event_date, hour_start
    QUALIFY row_number() OVER (PARTITION BY site_id, event_date
                               ORDER BY round(sum(watts), 6) DESC, hour_start) = 1
)
SELECT site_id, event_date, count(*) AS devices, peak_hour, peak_watts,
       peak_watts / sum(own_peak) AS coincidence
FROM together
JOIN (SELECT site_id, event_date, device_id, max(watts) AS own_peak FROM located GROUP BY ALL)
USING (site_id, event_date)
GROUP BY site_id, event_date, peak_hour, peak_watts
