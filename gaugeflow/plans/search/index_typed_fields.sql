-- uses: document_fields
SELECT doc_id, index_name, device_id, event_time, variable_id, string_term, double_val
FROM document_fields
