-- The rows of every table before the marts are published, and after.
WITH demands AS {demand_ingest}, requests AS {request_ingest}, marts AS {loaded_demands},
sizes AS (
    SELECT source_env, 'raw.' || table_name AS table_name, stored_rows AS n FROM demands
    UNION ALL SELECT source_env, 'raw.requests', stored_rows FROM requests
    UNION ALL SELECT source_env, 'curated.requests', stored_rows FROM requests SEMI JOIN marts USING (source_env)
    UNION ALL SELECT source_env, 'curated.demands_' || mart, count(*) FROM marts GROUP BY ALL
    UNION ALL
    SELECT source_env, 'analytics.demands_summary',
        count(DISTINCT (month, sending_firm, if(sending_firm IS NULL, mart, '')))
    FROM marts WHERE mart IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT source_env, unnest([
        'raw.cases', 'raw.metadata', 'raw.templates', 'raw.audit', 'raw.requests', 'curated.demands_archived',
        'curated.demands_uploaded', 'curated.requests', 'analytics.demands_summary'
    ]) AS table_name
    FROM (SELECT source_env FROM demands UNION SELECT source_env FROM requests)
)
SELECT source_env, table_name, if(table_name LIKE 'raw.%', coalesce(n, 0), 0) AS rows_at_stop,
    coalesce(n, 0) AS rows_after_restart
FROM expected LEFT JOIN sizes USING (source_env, table_name)
