-- uses: points, last_settings
WITH RECURSIVE means AS (
    SELECT device_id, site_id, time_bucket(INTERVAL 3 HOURS, event_time) AS bucket, avg(value) AS x
    FROM points JOIN last_settings USING (device_id)
    WHERE variable_id = 'pressure' AND value BETWEEN 950 AND 1050 AND site_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT a.device_id AS one, b.device_id AS other
    FROM means AS a JOIN means AS b USING (site_id, bucket)
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND corr(a.x, b.x) >= 0.95
), reach AS (
    SELECT DISTINCT device_id, site_id, device_id AS reached FROM means
    UNION
    SELECT device_id, site_id, other FROM reach JOIN links ON one = reached
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT device_id, site_id, min(reached) AS group_id FROM reach GROUP BY ALL)
