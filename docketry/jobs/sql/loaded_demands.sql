-- The rows of both demand marts in every source system whose daily load publishes them. Ids are prefixed with
-- the source system, which keeps the systems apart in one set of tables.
WITH ingested AS (
    SELECT source_env FROM {demand_ingest} WHERE published INTERSECT SELECT source_env FROM {request_ingest}
    WHERE published
),
raw_cases AS (
    SELECT b.* REPLACE (source_env || chr(1) || document_id AS document_id)
    FROM {build_cases} AS b JOIN document_items USING (line_id) SEMI JOIN ingested USING (source_env)
),
raw_metadata AS (
    SELECT b.* REPLACE (
        source_env || chr(1) || document_id AS document_id,
        if(demand_template_id = '', '', source_env || chr(1) || demand_template_id) AS demand_template_id
    )
    FROM {build_metadata} AS b JOIN metadata_items USING (line_id)
),
raw_templates AS (
    SELECT b.* REPLACE (source_env || chr(1) || template_id AS template_id)
    FROM {build_templates} AS b JOIN template_items USING (line_id)
),
raw_audit AS (
    SELECT b.* REPLACE (source_env || chr(1) || document_id AS document_id)
    FROM {build_audit} AS b JOIN audit_items USING (line_id)
),
marts AS (
    SELECT 'uploaded' AS mart, document_id, demand_uploaded_date AS happened, sending_firm FROM {demands_uploaded}
    UNION ALL
    SELECT 'archived', document_id, demand_archived_date, sending_firm FROM {demands_archived}
),
counted AS (
    SELECT split_part(document_id, chr(1), 1) AS source_env, *, count(*) OVER (PARTITION BY mart, document_id) AS copies
    FROM marts
)
SELECT source_env, mart, strftime(happened, '%Y-%m') AS month, sending_firm
FROM ingested LEFT JOIN counted USING (source_env)
QUALIFY coalesce(max(copies) OVER (PARTITION BY source_env), 1) = 1
