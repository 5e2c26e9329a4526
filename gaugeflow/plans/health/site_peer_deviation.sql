-- uses: points, effective_settings
SELECT m.device_id, event_date, site_id, count(*) OVER site_day AS peers, device_median,
       median(device_median) OVER site_day AS site_median,
       round(abs(device_median - site_median), 6) > 2 AS deviates
FROM (SELECT device_id, event_time::DATE AS event_date, median(value) AS device_median
      FROM points WHERE variable_id = 'temperature' GROUP BY ALL) AS m
ASOF JOIN effective_settings AS s
  ON s.device_id = m.device_id AND event_date::TIMESTAMPTZ >= valid_from
WHERE site_id IS NOT NULL
WINDOW site_day AS (PARTITION BY site_id, event_date)
QUALIFY peers >= 3
