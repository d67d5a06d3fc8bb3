-- Every person of a sound document line: their role, their place among its candidates, and their name.
WITH sound AS (
    SELECT line_id, doc, try_cast(doc ->> '$.sendingFirm.caseManagers' AS JSON) AS managers,
        [doc -> '$.sendingFirm', doc -> '$.claimInfo', try_cast(doc ->> '$.caseManagementMetadata' AS JSON)] AS parents
    FROM {document_lines} WHERE reject_reason IS NULL
),
people AS (
    SELECT line_id, role, place, json_extract(parent, '$.' || role) AS person
    FROM sound, unnest(parents) WITH ORDINALITY AS p(parent, place),
        unnest(['claimant', 'primaryContact', 'attorney']) AS r(role)
    WHERE len(json_keys(person)) > 0
    UNION ALL
    SELECT line_id, 'collaborator', place, if(json_exists(entry, '$.M'), json_extract(entry, '$.M'), entry) AS person
    FROM sound, unnest(json_extract(managers, '$[*]') || json_extract(managers, '$.L[*]'))
        WITH ORDINALITY AS e(entry, place)
    WHERE json_type(person) = 'OBJECT'
),
spelt AS (
    SELECT *, [
        CASE 'VARCHAR'
            WHEN json_type(person, part) THEN json_extract_string(person, part)
            WHEN json_type(person, part || '.S') THEN json_extract_string(person, part || '.S')
            ELSE ''
        END FOR part IN ['$.firstName', '$.lastName']
    ] AS parts
    FROM people
)
SELECT line_id, role, place,
    coalesce(nullif(regexp_replace(parts[1] || ' ' || parts[2], '{outer_space}', '', 'g'), ''), parts[1]) AS name
FROM spelt
