-- uses: last_settings, document_fields
SELECT device_id, valid_from AS retired_at,
       (SELECT count(*) FROM telemetry WHERE device_id = s.device_id) AS lake_rows_deleted,
       (SELECT count(*) FROM document_fields WHERE device_id = s.device_id) AS index_docs_deleted,
       0::BIGINT AS rows_left
FROM last_settings AS s
WHERE NOT enabled
