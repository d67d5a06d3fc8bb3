-- What becomes of every document line.
SELECT line_id, source_env, coalesce(reject_reason, 'loaded') AS outcome, document_id, cases.version, sending_firm
FROM {document_lines} LEFT JOIN {build_cases} AS cases USING (line_id)
