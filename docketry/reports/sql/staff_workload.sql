-- The demands of each person, by role.
WITH uploaded AS {demands_uploaded},
roles AS (
    SELECT *, assigned_attorney AS person, 'attorney' AS role FROM uploaded
    UNION ALL SELECT *, assigned_case_manager, 'manager' FROM uploaded
    UNION ALL SELECT *, unnest(assigned_case_collaborator), 'collaborator' FROM uploaded
)
SELECT coalesce(sending_firm, '') AS sending_firm, person,
    count(DISTINCT document_id) FILTER (role = 'attorney') AS as_attorney,
    count(DISTINCT document_id) FILTER (role = 'manager') AS as_manager,
    count(DISTINCT document_id) FILTER (role = 'collaborator') AS as_collaborator,
    count(DISTINCT document_id) AS demand_count,
    count(DISTINCT document_id) FILTER (demand_archived_date IS NULL) AS open_demands
FROM roles
WHERE person <> ''
GROUP BY ALL
