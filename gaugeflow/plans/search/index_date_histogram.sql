-- uses: document_fields
WITH shown AS (
    SELECT * FROM document_fields
    WHERE variable_id IS NOT NULL
      AND event_time >= '2025-12-31 00:00:00+05:30' AND event_time < '2026-01-03 00:00:00+05:30'
), buckets AS (
    SELECT variable_id,
           TIMESTAMPTZ '2025-12-30 18:30:00Z' + to_hours(3 * unnest(range(24))) AS bucket_start
    FROM (SELECT DISTINCT variable_id FROM shown)
)
SELECT b.variable_id, bucket_start, count(doc_id) AS doc_count, avg(double_val) AS mean_value,
       sum(count(doc_id)) OVER (PARTITION BY b.variable_id ORDER BY bucket_start)::BIGINT
           AS running_count
FROM buckets AS b
LEFT JOIN shown AS s
       ON s.variable_id = b.variable_id
      AND event_time >= bucket_start AND event_time < bucket_start + INTERVAL 3 HOURS
GROUP BY b.variable_id, bucket_start
