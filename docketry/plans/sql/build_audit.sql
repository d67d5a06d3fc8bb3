-- The row of every archive action.
WITH archives AS (
    SELECT *, [
        json_extract_string(v, if(json_exists(v, '$.S'), '$.S', '$'))
        FOR v IN json_extract(doc, ['$.payload.archiveReason', '$.payload.archiveComments'])
    ] AS notes
    FROM {audit_actions} WHERE action_type = 'DemandArchived'
)
SELECT line_id, doc ->> '$.auditRecordId' AS audit_record_id, doc ->> '$.documentId' AS document_id,
    try_cast(round(exact_ts) AS BIGINT) AS created_ts, action_type,
    notes[1] AS last_archive_reason, notes[2] AS last_archive_comment
FROM archives
