-- The ids that one table uses and another lacks.
WITH dangling AS (
    SELECT 'case_without_metadata' AS rule_name, document_id AS id_value
    FROM raw_cases ANTI JOIN raw_metadata USING (document_id)
    UNION ALL SELECT 'metadata_without_case', document_id FROM raw_metadata ANTI JOIN raw_cases USING (document_id)
    UNION ALL SELECT 'audit_without_case', document_id FROM raw_audit ANTI JOIN raw_cases USING (document_id)
    UNION ALL
    SELECT 'archived_without_audit', document_id FROM raw_metadata ANTI JOIN raw_audit USING (document_id)
    WHERE demand_archived_ts IS NOT NULL
    UNION ALL
    SELECT 'unknown_template', nullif(demand_template_id, '')
    FROM raw_metadata ANTI JOIN raw_templates ON demand_template_id = template_id
)
SELECT rule_name, id_value, count(*) AS row_count FROM dangling WHERE id_value IS NOT NULL GROUP BY ALL
