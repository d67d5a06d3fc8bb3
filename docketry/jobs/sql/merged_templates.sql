-- The stored templates and the live system's complete ones.
SELECT * FROM raw_templates
UNION ALL
SELECT template_id, template_name, version, default_demand_config
FROM {build_templates} JOIN template_items USING (line_id)
WHERE source_env = 'prod' AND template_id IS NOT NULL AND template_name IS NOT NULL AND version IS NOT NULL
