-- Billable uploaded demands at their current version.
SELECT sending_firm, document_id, demand_uploaded_date, demand_archived_date, matter_name, client_name,
    recipient_carrier, claim_number, claim_coverage, loss_state, assigned_case_manager,
    client_id AS matter_client_id, assigned_attorney, assigned_case_collaborator
FROM {latest_case} JOIN {demand_events} USING (document_id)
WHERE event = 'upload' AND billed
