-- The top-level attributes of each export, by kind of value.
WITH lines AS (
    SELECT 'document_items' AS export_name, try_cast(item AS JSON) AS doc FROM document_items
    UNION ALL SELECT 'metadata_items', try_cast(item AS JSON) FROM metadata_items
    UNION ALL SELECT 'template_items', try_cast(item AS JSON) FROM template_items
    UNION ALL SELECT 'audit_items', try_cast(item AS JSON) FROM audit_items
),
members AS (
    SELECT export_name, unnest(json_keys(doc)) AS attribute, unnest(json_type(doc, '$.*')) AS kind FROM lines
    UNION ALL
    SELECT export_name, '', 'UNREADABLE' FROM lines WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
)
SELECT export_name, attribute,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END
        AS value_kind,
    count(*) AS item_count
FROM members
GROUP BY ALL
