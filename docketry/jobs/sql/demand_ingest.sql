-- What becomes of the lines of each source system and export.
WITH lines AS (
    SELECT source_env, 'cases' AS table_name,
        CASE WHEN reject_reason IS NULL THEN 'built' WHEN reject_reason = 'unreadable' THEN 'unreadable'
            ELSE 'rejected' END
            AS outcome
    FROM {document_lines}
    UNION ALL
    SELECT source_env, 'metadata', outcome FROM {metadata_lines}
    UNION ALL
    SELECT source_env, 'templates', if(missing_fields IS NULL, 'unreadable', 'built')
    FROM template_items LEFT JOIN {build_templates} USING (line_id)
    UNION ALL
    SELECT source_env, 'audit', if(doc IS NULL, 'unreadable', if(action_type = 'DemandArchived', 'built', 'skipped'))
    FROM audit_items LEFT JOIN {audit_actions} USING (line_id, source_env)
),
loads AS (SELECT DISTINCT source_env, unnest(['cases', 'metadata', 'templates', 'audit']) AS table_name FROM lines),
nulls AS (SELECT source_env, table_name, count(DISTINCT line_id) AS n FROM {check_required_fields} GROUP BY ALL),
counts AS (
    SELECT source_env, table_name, count(outcome) AS scanned,
        count(*) FILTER (outcome = 'unreadable') AS unreadable, count(*) FILTER (outcome = 'skipped') AS skipped,
        count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'built') AS built,
        coalesce(max(n), 0) AS null_violations
    FROM loads LEFT JOIN lines USING (source_env, table_name) LEFT JOIN nulls USING (source_env, table_name)
    GROUP BY ALL
)
SELECT *, sum(unreadable + null_violations) OVER (PARTITION BY source_env) = 0 AS published,
    if(published, built, 0) AS stored_rows
FROM counts
