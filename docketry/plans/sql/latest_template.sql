-- Each template's current version, its client-level flag and its demands.
SELECT template_id, version, template_name,
    if(contains(lower(replace(template_name, 'İ', '?')), 'client'), 'YES', 'NO') AS client_level_flag,
    count(DISTINCT client_level_flag) OVER (PARTITION BY template_id) > 1 AS flag_changed,
    (SELECT count(DISTINCT document_id) FROM raw_metadata WHERE demand_template_id = template_id) AS demand_count
FROM raw_templates
WHERE template_id <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY template_id ORDER BY version DESC, template_name)
