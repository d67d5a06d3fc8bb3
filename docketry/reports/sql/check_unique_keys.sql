-- The natural keys that several rows hold.
WITH keyed AS (
    SELECT 'case_version' AS key_name, document_id || '|' || version AS key_value, to_json(t) AS content
    FROM raw_cases t
    UNION ALL SELECT 'metadata_document', document_id, to_json(t) FROM raw_metadata t
    UNION ALL SELECT 'template_version', template_id || '|' || version, to_json(t) FROM raw_templates t
    UNION ALL SELECT 'audit_record', audit_record_id, to_json(t) FROM raw_audit t
    UNION ALL SELECT 'audit_time', document_id || '|' || created_ts, to_json(t) FROM raw_audit t
)
SELECT key_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
