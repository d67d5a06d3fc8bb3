-- The summary over the merged tables.
WITH new_cases AS {upsert_cases}, new_metadata AS {upsert_metadata}, new_templates AS {merged_templates},
new_audit AS (
    SELECT * FROM raw_audit
    UNION ALL
    SELECT b.* EXCLUDE line_id
    FROM {build_audit} AS b JOIN audit_items USING (line_id) ANTI JOIN raw_audit USING (audit_record_id)
    WHERE source_env = 'prod' AND audit_record_id IS NOT NULL AND document_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY audit_record_id)
)
FROM (
    WITH raw_cases AS (FROM new_cases), raw_metadata AS (FROM new_metadata), raw_templates AS (FROM new_templates),
        raw_audit AS (FROM new_audit)
    FROM {demands_summary}
)
