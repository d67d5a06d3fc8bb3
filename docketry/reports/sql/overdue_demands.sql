-- The open demands that were past their deadline at the start of 2026.
WITH cases AS (
    SELECT source_env, document_id, sending_firm, recipient_carrier, due_days
    FROM {build_cases} JOIN {document_lines} USING (line_id, version)
    QUALIFY 1 = row_number() OVER (PARTITION BY source_env, document_id ORDER BY version DESC, line_id DESC)
),
states AS (
    FROM {build_metadata} JOIN metadata_items USING (line_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY source_env, document_id ORDER BY written_at DESC, line_id DESC)
)
SELECT source_env, document_id, sending_firm, recipient_carrier,
    demand_uploaded_ts + try_cast(round(due_days * 86400) AS BIGINT) AS due_ts,
    ((epoch(TIMESTAMP '2026-01-01')::BIGINT - due_ts) // 86400)::INT AS days_overdue,
    receipt_ack_ts IS NOT NULL AS acknowledged
FROM cases JOIN states USING (source_env, document_id)
WHERE due_days > 0 AND demand_archived_ts IS NULL AND due_ts < epoch(TIMESTAMP '2026-01-01')
