-- Billable archived demands, once for each of their last audit rows.
SELECT demand_archived_date, document_id, sending_firm, matter_name, client_name, recipient_carrier,
    claim_number, claim_coverage, loss_state, assigned_attorney, assigned_case_manager,
    coalesce(last_archive_reason, '') AS last_archive_reason,
    coalesce(last_archive_comment, '') AS last_archive_comment
FROM {latest_case} JOIN {demand_events} USING (document_id) LEFT JOIN {latest_audit} USING (document_id)
WHERE event = 'archive' AND billed
