-- The sent demands without a receipt in 14 days.
WITH used AS (
    SELECT *, max(action_ts) OVER (PARTITION BY source_env) AS now_ts,
        min(action_ts) FILTER (action_type = 'DemandSent') OVER (PARTITION BY source_env, document_id) AS sent_ts
    FROM {audit_actions} WHERE document_id IS NOT NULL AND action_ts IS NOT NULL
)
SELECT source_env, document_id, sent_ts, sent_ts + 1209600 AS deadline_ts,
    min(action_ts) FILTER (action_type = 'DemandReceived' AND action_ts >= sent_ts) AS received_ts
FROM used
WHERE deadline_ts < now_ts
GROUP BY ALL
HAVING received_ts IS NULL OR received_ts > deadline_ts
