-- The version in force at each audit action.
WITH saves AS (
    SELECT source_env, document_id, trunc(saved_at) AS saved_ts, line_id AS case_line_id, version, sending_firm
    FROM {build_cases} JOIN {document_lines} USING (line_id, version)
    QUALIFY 1 = row_number() OVER (PARTITION BY source_env, document_id, saved_ts ORDER BY version DESC, line_id DESC)
)
SELECT line_id, a.document_id, action_ts, case_line_id, version, sending_firm
FROM (FROM {audit_actions} WHERE document_id IS NOT NULL AND action_ts IS NOT NULL) AS a
    ASOF LEFT JOIN saves AS s ON a.source_env = s.source_env AND a.document_id = s.document_id AND action_ts >= saved_ts
