-- The reasons that archive actions state where the load does not look.
WITH places AS (
    SELECT line_id, source_env, b.document_id, unnest(['top_level', 'payload_as_text']) AS found_in,
        unnest([
            json_extract(doc, '$.lastArchiveReason'),
            json_extract(try_cast(doc ->> '$.payload' AS JSON), '$.archiveReason')
        ]) AS stated
    FROM {build_audit} AS b JOIN {audit_actions} USING (line_id)
    WHERE last_archive_reason IS NULL
)
SELECT * EXCLUDE stated, json_extract_string(stated, if(json_type(stated) = 'OBJECT', '$.S', '$')) AS stated_reason
FROM places
WHERE stated_reason <> ''
