-- Every readable audit line, with its ids where they are strings and its time in whole seconds.
SELECT line_id, source_env, scan_segment, written_at, doc,
    if(json_type(doc, '$.auditRecordId') = 'VARCHAR', doc ->> '$.auditRecordId', NULL) AS audit_record_id,
    if(json_type(doc, '$.documentId') = 'VARCHAR', doc ->> '$.documentId', NULL) AS document_id,
    if(json_type(doc, '$.actorId') = 'VARCHAR', doc ->> '$.actorId', NULL) AS actor_id,
    doc ->> '$.actionType' AS action_type,
    try_cast(regexp_extract(doc ->> '$.createdTs', '{number}', 1) AS DOUBLE) AS exact_ts,
    try_cast(trunc(exact_ts) AS BIGINT) AS action_ts
FROM (SELECT *, try_cast(item AS JSON) AS doc FROM audit_items)
WHERE json_type(doc) = 'OBJECT'
