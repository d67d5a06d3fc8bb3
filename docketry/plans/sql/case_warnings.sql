-- The optional fields of sound document lines that hold something of the wrong kind.
WITH sound AS (
    SELECT line_id, source_env, doc, try_cast(doc ->> '$.caseManagementMetadata' AS JSON) AS matter,
        try_cast(doc ->> '$.sendingFirm.caseManagers' AS JSON) AS managers,
        ['null', 'false', '""', '[]', '{}', '0', '0.0', '-0.0'] AS blanks
    FROM {document_lines} WHERE reject_reason IS NULL
),
people AS (
    SELECT line_id, source_env, blanks, parent || '.' || role AS field_path,
        json_extract(if(parent = 'caseManagementMetadata', matter, json_extract(doc, '$.' || parent)), '$.' || role)
            AS person
    FROM sound, unnest(['sendingFirm', 'claimInfo', 'caseManagementMetadata']) AS p(parent),
        unnest(['claimant', 'primaryContact', 'attorney']) AS r(role)
),
judged AS (
    SELECT line_id, source_env, 'caseManagementMetadata' AS field_path,
        CASE WHEN matter IS NULL THEN 'broken_json' WHEN json_type(matter) <> 'OBJECT' THEN 'not_an_object' END
            AS warning_reason
    FROM sound WHERE (doc ->> '$.caseManagementMetadata') IS NOT NULL
    UNION ALL
    SELECT line_id, source_env, 'sendingFirm.caseManagers',
        CASE
            WHEN managers IS NULL THEN 'broken_json'
            WHEN json_type(managers) <> 'ARRAY' AND json_type(managers, '$.L') IS DISTINCT FROM 'ARRAY'
                THEN 'not_a_list'
            WHEN list_contains([
                coalesce(json_type(entry, '$.M'), json_type(entry)) = 'OBJECT'
                FOR entry IN json_extract(managers, '$[*]') || json_extract(managers, '$.L[*]')
            ], false) THEN 'bad_entry'
        END
    FROM sound WHERE NOT list_contains(blanks, json_extract(doc, '$.sendingFirm.caseManagers')::VARCHAR)
    UNION ALL
    SELECT line_id, source_env, field_path, 'not_an_object'
    FROM people WHERE json_type(person) <> 'OBJECT' AND NOT list_contains(blanks, person::VARCHAR)
)
FROM judged WHERE warning_reason IS NOT NULL
