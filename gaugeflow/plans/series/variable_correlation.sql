-- uses: points
SELECT device_id, a.variable_id AS variable_a, b.variable_id AS variable_b, count(*) AS pairs,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM points AS a JOIN points AS b USING (device_id, event_time)
WHERE a.variable_id < b.variable_id
GROUP BY ALL
HAVING pairs >= 10
