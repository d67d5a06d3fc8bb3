-- Rejects per sliding window.
WITH windowed AS (
    SELECT source_env, reject_reason,
        time_bucket(INTERVAL 6 HOUR, written_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {document_lines}
)
SELECT source_env, window_start, count(*) AS line_count, count(reject_reason) AS rejected,
    rejected >= 3 AND rejected * 10 > line_count AS alert
FROM windowed
GROUP BY source_env, window_start
