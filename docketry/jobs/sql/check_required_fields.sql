-- The null required columns of built rows.
WITH required AS (
    SELECT 'metadata' AS table_name, line_id, unnest(['document_id', 'document_type']) AS column_name, source_env,
        unnest([document_id, document_type]) AS content
    FROM {build_metadata} JOIN metadata_items USING (line_id)
    UNION ALL
    SELECT 'templates', line_id, unnest(['template_id', 'template_name', 'version']), source_env,
        unnest([template_id, template_name, version::VARCHAR])
    FROM {build_templates} JOIN template_items USING (line_id)
    UNION ALL
    SELECT 'audit', line_id, unnest(['audit_record_id', 'document_id']), source_env,
        unnest([audit_record_id, document_id])
    FROM {build_audit} JOIN audit_items USING (line_id)
)
SELECT * EXCLUDE content FROM required WHERE content IS NULL
