-- uses: validate_required, index_documents
SELECT log_offset, index_name, document, reject_reason
FROM validate_required LEFT JOIN index_documents ON doc_id = log_offset
