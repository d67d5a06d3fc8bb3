-- The stored cases with the live system's versions merged in.
WITH incoming AS (
    SELECT b.* EXCLUDE line_id FROM {build_cases} AS b JOIN document_items USING (line_id)
    WHERE source_env = 'prod' AND document_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY document_id, version ORDER BY written_at DESC, line_id DESC)
)
SELECT *, 'kept' AS merge_action FROM raw_cases ANTI JOIN incoming USING (document_id, version)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN raw_cases USING (document_id, version)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN raw_cases USING (document_id, version)
