-- The unreadable and rejected lines of all exports.
WITH lines AS (
    SELECT 'cases' AS table_name, line_id, source_env, reject_reason, item FROM {document_lines}
    UNION ALL
    SELECT 'metadata', line_id, source_env, reject_reason, item
    FROM {metadata_lines} JOIN metadata_items USING (line_id, source_env)
    UNION ALL
    SELECT 'templates', line_id, source_env, 'unreadable', item
    FROM template_items ANTI JOIN {build_templates} USING (line_id)
    UNION ALL
    SELECT 'audit', line_id, source_env, 'unreadable', item FROM audit_items ANTI JOIN {audit_actions} USING (line_id)
)
SELECT * FROM lines WHERE reject_reason IS NOT NULL
