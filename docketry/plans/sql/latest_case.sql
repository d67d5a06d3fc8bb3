-- Each document's row of highest version.
SELECT *, count(*) OVER (PARTITION BY document_id) AS version_rows
FROM raw_cases
WHERE document_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY document_id
    ORDER BY version DESC NULLS FIRST, customer_id NULLS FIRST, matter_tech_id NULLS FIRST,
        matter_name NULLS FIRST, claim_coverage NULLS FIRST, claim_number NULLS FIRST, loss_state NULLS FIRST,
        sending_firm NULLS FIRST, recipient_carrier NULLS FIRST, assigned_attorney NULLS FIRST,
        [coalesce('>' || name, '') FOR name IN assigned_case_collaborator] NULLS FIRST,
        assigned_case_manager NULLS FIRST, client_id NULLS FIRST, client_name NULLS FIRST,
        matter_id NULLS FIRST, related_insurance_id NULLS FIRST
)
