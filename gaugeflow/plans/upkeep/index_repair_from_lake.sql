-- uses: document_fields
SELECT device_id, variable_id, event_time, string_val,
       count(*) FILTER (in_lake) AS lake_copies, count(*) FILTER (NOT in_lake) AS index_copies,
       CASE WHEN lake_copies > index_copies THEN 'add' WHEN lake_copies = 0 THEN 'keep'
            ELSE 'trim' END AS action
FROM (
    SELECT device_id, variable_id, date_trunc('millisecond', event_time) AS event_time, string_val,
           true AS in_lake
    FROM telemetry
    UNION ALL SELECT device_id, variable_id, event_time, string_val, false FROM document_fields
)
WHERE device_id IS NOT NULL AND variable_id IS NOT NULL
  AND event_time::DATE BETWEEN '2025-12-31' AND '2026-01-02'
GROUP BY device_id, variable_id, event_time, string_val
HAVING lake_copies <> index_copies
