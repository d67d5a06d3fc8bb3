-- The stored requests with the live system's newest report rows merged in.
WITH incoming AS (
    SELECT b.* EXCLUDE (page_id, row_no) FROM {build_requests} AS b JOIN report_pages USING (page_id)
    WHERE source_env = 'prod' AND request_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, page_id DESC, row_no DESC)
)
SELECT *, 'kept' AS merge_action FROM raw_requests ANTI JOIN incoming USING (request_id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN raw_requests USING (request_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN raw_requests USING (request_id)
