-- The row of every sound metadata line.
SELECT line_id,
    if(json_exists(doc, '$.documentId'), doc ->> '$.documentId', 'unknown') AS document_id,
    doc ->> '$.documentType' AS document_type,
    received[-1] AS receipt_ack_ts,
    CASE json_extract(doc, '$.demandIsDeliverable')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS demand_is_deliverable,
    doc ->> '$.demandTemplateId' AS demand_template_id,
    NULL::VARCHAR AS demand_template_pinned_version,
    try_cast(round(try_cast(regexp_extract(doc ->> '$.createdTs', '{number}', 1) AS DOUBLE)) AS BIGINT)
        AS demand_uploaded_ts,
    archived[-1] AS demand_archived_ts
FROM {metadata_lines}
WHERE outcome = 'built'
