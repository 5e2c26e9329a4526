-- uses: document_fields
WITH terms AS (
    SELECT index_name, 'device_id' AS field_name, device_id AS term FROM document_fields
    UNION ALL SELECT index_name, 'variable_id', variable_id FROM document_fields
    UNION ALL SELECT index_name, 'string_val', string_term FROM document_fields
), ranked AS (
    SELECT index_name, field_name,
           row_number() OVER (PARTITION BY index_name, field_name
                              ORDER BY count(*) DESC, term)::INT AS term_rank,
           term, count(*) AS doc_count
    FROM terms WHERE term IS NOT NULL
    GROUP BY index_name, field_name, term
)
SELECT *, sum(if(term_rank > 10, doc_count, 0)) OVER (PARTITION BY index_name, field_name)::BIGINT
              AS other_docs
FROM ranked
QUALIFY term_rank <= 10
