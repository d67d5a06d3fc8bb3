-- The row of every readable template line.
SELECT line_id, doc ->> '$.templateId' AS template_id, doc ->> '$.templateName' AS template_name,
    try_cast(round(try_cast(regexp_extract(doc ->> '$.version', '{number}', 1) AS DOUBLE)) AS INT) AS version,
    doc ->> '$.defaultDemandConfig' AS default_demand_config,
    [k FOR k IN ['templateId', 'templateName', 'version'] IF json_extract_string(doc, k) IS NULL] AS missing_fields
FROM (SELECT line_id, try_cast(item AS JSON) AS doc FROM template_items)
WHERE json_type(doc) = 'OBJECT'
