-- uses: document_fields
SELECT row_number() OVER (ORDER BY event_time DESC, doc_id)::INT AS hit_rank, doc_id, index_name,
       device_id, event_time, double_val, count(*) OVER () AS total_hits
FROM document_fields
WHERE starts_with(index_name, 'iot-data-2026_01_') AND variable_id = 'co2'
  AND double_val >= 1500 AND double_val < 2500
  AND event_time >= '2026-01-01 06:00:00Z' AND event_time < '2026-01-03 00:00:00Z'
QUALIFY hit_rank <= 500
