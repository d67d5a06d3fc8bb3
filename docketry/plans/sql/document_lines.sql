-- Every document line, parsed, with its reject reason if it has one.
WITH parsed AS (SELECT *, try_cast(item AS JSON) AS doc FROM document_items),
typed AS (
    SELECT *,
        try_cast(round(try_cast(regexp_extract(doc ->> '$.version', '{number}', 1) AS DOUBLE)) AS INT) AS version,
        try_cast(regexp_extract(doc ->> '$.createdTs', '{number}', 1) AS DOUBLE) AS saved_at,
        json_extract(doc, '$.demandDetails.demandResponseRelativeDueDate') AS due,
        try_cast(regexp_extract(due ->> '$', '{number}', 1) AS DOUBLE) AS due_days,
        json_extract(doc, '$.attachments[*]') AS files
    FROM parsed
)
SELECT *,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN list_contains(json_exists(doc, [
            '$.documentId', '$.customerId', '$.version', '$.createdTs', '$.attachments',
            '$.sendingFirm.firmName', '$.claimInfo.claimCoverage', '$.claimInfo.claimNumber',
            '$.recipientCarrier.carrierCommonName', '$.demandDetails.demandResponseRelativeDueDate'
        ]), false) THEN 'missing_key'
        WHEN version IS NULL OR isfinite(saved_at) IS NOT TRUE
            OR isfinite(due_days) IS NOT TRUE AND due::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
            THEN 'bad_number'
        WHEN json_type(doc, '$.attachments') <> 'ARRAY' OR list_contains([
            json_exists(f, '$.sourceFileSize')
                AND isfinite(try_cast(regexp_extract(f ->> '$.createdTs', '{number}', 1) AS DOUBLE)) IS TRUE
            FOR f IN files
        ], false) THEN 'bad_attachment'
    END AS reject_reason
FROM typed
