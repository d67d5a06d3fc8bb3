-- Each user's runs of actions at most 1,800 seconds apart.
WITH paced AS (
    SELECT *, action_ts - lag(action_ts) OVER (PARTITION BY source_env, actor_id ORDER BY action_ts) AS pause
    FROM {audit_actions} WHERE actor_id IS NOT NULL AND audit_record_id IS NOT NULL AND action_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY source_env, actor_id ORDER BY action_ts) AS session
    FROM paced
)
SELECT source_env, actor_id, min(action_ts) AS start_ts, max(action_ts) AS end_ts,
    count(DISTINCT audit_record_id) AS action_count, count(DISTINCT document_id) AS document_count
FROM numbered
GROUP BY source_env, actor_id, session
