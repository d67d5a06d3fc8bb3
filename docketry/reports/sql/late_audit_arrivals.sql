-- How late audit lines arrive, per day.
SELECT source_env, written_at::DATE AS arrival_day, count(*) AS line_count,
    count(*) FILTER (delay > 86400) AS late_lines,
    count(*) FILTER (action_ts < epoch(date_trunc('month', written_at))) AS earlier_month_lines,
    max(delay) AS max_delay_seconds
FROM (SELECT *, epoch_us(written_at) // 1000000 - action_ts AS delay FROM {audit_actions})
WHERE delay IS NOT NULL
GROUP BY ALL
