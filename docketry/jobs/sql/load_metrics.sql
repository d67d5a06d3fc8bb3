-- The counters of a demand load.
WITH counted AS (
    SELECT source_env, if(reject_reason IS NULL, 'documents_built', 'documents_failed') AS counter, 1 AS n
    FROM {document_lines}
    UNION ALL
    SELECT source_env, 'metadata_failed', 1 FROM {metadata_lines} WHERE outcome <> 'built'
    UNION ALL
    SELECT source_env, unnest(['metadata_built', 'received_entries', 'archived_entries']),
        unnest([1, len(received), len(archived)])
    FROM {metadata_lines} WHERE outcome = 'built'
    UNION ALL
    SELECT source_env, 'incomplete_templates', (len(missing_fields) > 0)::INT
    FROM template_items LEFT JOIN {build_templates} USING (line_id)
    UNION ALL
    SELECT source_env, if(len(json_keys(doc, '$.payload')) > 0, 'valid_payloads', 'missing_payloads'),
        (action_type = 'DemandArchived')::INT
    FROM audit_items LEFT JOIN {audit_actions} USING (line_id, source_env)
)
SELECT source_env, coalesce(COLUMNS(* EXCLUDE source_env), 0)::BIGINT
FROM counted PIVOT (
    sum(n) FOR counter IN (
        'documents_built', 'documents_failed', 'metadata_built', 'metadata_failed', 'received_entries',
        'archived_entries', 'incomplete_templates', 'valid_payloads', 'missing_payloads'
    )
)
