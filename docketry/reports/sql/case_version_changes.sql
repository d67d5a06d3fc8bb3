-- The tracked columns that differ from one version to the next.
WITH versions AS (
    SELECT document_id, version, to_json(c) AS new
    FROM raw_cases AS c
    WHERE document_id IS NOT NULL AND version IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY document_id, version
        ORDER BY customer_id NULLS FIRST, matter_tech_id NULLS FIRST, matter_name NULLS FIRST,
            claim_coverage NULLS FIRST, claim_number NULLS FIRST, loss_state NULLS FIRST, sending_firm NULLS FIRST,
            recipient_carrier NULLS FIRST, assigned_attorney NULLS FIRST,
            [coalesce('>' || name, '') FOR name IN assigned_case_collaborator] NULLS FIRST,
            assigned_case_manager NULLS FIRST
    )
),
pairs AS (
    SELECT *, lag(version) OVER w AS previous_version, lag(new) OVER w AS old
    FROM versions WINDOW w AS (PARTITION BY document_id ORDER BY version)
),
fields AS (
    SELECT *, unnest([
        'customer_id', 'sending_firm', 'recipient_carrier', 'claim_number', 'claim_coverage', 'loss_state',
        'assigned_attorney', 'assigned_case_manager'
    ]) AS column_name
    FROM pairs WHERE old IS NOT NULL
)
SELECT document_id, version, column_name, previous_version,
    json_extract_string(old, column_name) AS old_value, json_extract_string(new, column_name) AS new_value
FROM fields
WHERE old_value IS DISTINCT FROM new_value
