-- The document lines that cannot become case rows.
SELECT line_id, source_env, reject_reason FROM {document_lines} WHERE reject_reason IS NOT NULL
