-- The fields that rows use, against the catalog.
WITH used AS (SELECT source_env, field_id, count(*) AS n FROM {report_cells} GROUP BY ALL),
catalogued AS (
    SELECT unnest((SELECT list(DISTINCT source_env) FROM report_pages)) AS source_env, * FROM {normalize_field_labels}
)
SELECT source_env, field_id, target_column, coalesce(n, 0) AS row_count,
    CASE
        WHEN camel_name IS NULL THEN 'uncatalogued'
        WHEN n IS NULL THEN 'unused'
        WHEN target_column IS NULL THEN 'no_column'
        WHEN count(n) OVER (PARTITION BY source_env, target_column) > 1 THEN 'collision'
        ELSE 'mapped'
    END AS field_status
FROM used FULL JOIN catalogued USING (source_env, field_id)
