-- The top-level attributes of every archive action.
SELECT line_id, scan_segment, doc ->> '$.auditRecordId' AS audit_record_id, doc ->> '$.documentId' AS document_id,
    try_cast(round(exact_ts) AS BIGINT) AS created_ts, action_type,
    doc ->> '$.lastArchiveReason' AS last_archive_reason, doc ->> '$.lastArchiveComment' AS last_archive_comment
FROM {audit_actions}
WHERE action_type = 'DemandArchived'
