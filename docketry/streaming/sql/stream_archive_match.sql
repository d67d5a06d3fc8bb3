-- The audit records within 300 seconds of each archive.
SELECT m.document_id, demand_archived_ts, count(DISTINCT audit_record_id) AS match_count,
    first(audit_record_id ORDER BY abs(created_ts - demand_archived_ts), audit_record_id) AS audit_record_id
FROM raw_metadata AS m
    LEFT JOIN raw_audit AS a ON a.document_id = m.document_id AND abs(created_ts - demand_archived_ts) <= 300
WHERE demand_archived_ts IS NOT NULL
GROUP BY ALL
