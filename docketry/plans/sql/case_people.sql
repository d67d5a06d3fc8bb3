-- Client, case manager and attorney of every sound document line.
SELECT line_id,
    arg_min(name, place) FILTER (role = 'claimant') AS client_name,
    arg_min(name, place) FILTER (role = 'primaryContact') AS assigned_case_manager,
    arg_min(name, place) FILTER (role = 'attorney') AS assigned_attorney
FROM {document_lines} LEFT JOIN {named_people} USING (line_id)
WHERE reject_reason IS NULL
GROUP BY line_id
