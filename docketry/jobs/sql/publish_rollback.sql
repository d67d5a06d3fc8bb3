-- What readers see around each source system's load over the stored tables.
WITH stored AS (
    SELECT 'cases' AS table_name, count(*) AS n FROM raw_cases
    UNION ALL SELECT 'metadata', count(*) FROM raw_metadata
    UNION ALL SELECT 'templates', count(*) FROM raw_templates
    UNION ALL SELECT 'audit', count(*) FROM raw_audit
)
SELECT source_env, table_name,
    if(bool_and(published AND (built > 0 OR n = 0)) OVER (PARTITION BY source_env), 'committed',
    'rolled_back') AS outcome,
    n AS rows_before, n AS rows_during, if(outcome = 'committed', built, n) AS rows_after
FROM {demand_ingest} JOIN stored USING (table_name)
