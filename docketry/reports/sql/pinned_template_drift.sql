-- The demands whose newest exported state is pinned to an earlier version of their template.
WITH pins AS (
    SELECT document_id, demand_template_id AS template_id, demand_uploaded_ts,
        try_cast(round(try_cast(regexp_extract(doc ->> '$.demandTemplatePinnedVersion', '{number}', 1) AS DOUBLE))
            AS INT) AS pinned_version
    FROM {build_metadata} JOIN (SELECT line_id, source_env, written_at, doc FROM {metadata_lines}) USING (line_id)
    WHERE source_env = 'prod' AND document_id <> 'unknown' AND document_type IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY document_id ORDER BY written_at DESC, line_id DESC)
),
versions AS (
    SELECT template_id, version, regexp_matches(min(template_name), '(?i)client') AS for_client
    FROM {merged_templates} WHERE template_id <> '' GROUP BY template_id, version
),
newest AS (
    SELECT template_id, max(version) AS current_version, arg_max(for_client, version) AS now_for_client
    FROM versions GROUP BY template_id
)
SELECT document_id, pins.template_id, pinned_version, current_version,
    strftime(make_timestamp(demand_uploaded_ts * 1000000), '%Y-%m') AS upload_month,
    CASE WHEN for_client IS NULL THEN 'unknown_pin' WHEN now_for_client > for_client THEN 'now_excluded'
        WHEN now_for_client < for_client THEN 'now_billable' ELSE 'none' END AS billing_effect
FROM pins JOIN newest USING (template_id)
    LEFT JOIN versions ON versions.template_id = pins.template_id AND version = pinned_version
WHERE pinned_version < current_version
