-- The stored metadata with the live system's newest states merged in.
WITH incoming AS (
    SELECT b.* EXCLUDE line_id FROM {build_metadata} AS b JOIN metadata_items USING (line_id)
    WHERE source_env = 'prod' AND document_id <> 'unknown' AND document_type IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY document_id ORDER BY written_at DESC, line_id DESC)
)
SELECT *, 'kept' AS merge_action FROM raw_metadata ANTI JOIN incoming USING (document_id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN raw_metadata USING (document_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN raw_metadata USING (document_id)
