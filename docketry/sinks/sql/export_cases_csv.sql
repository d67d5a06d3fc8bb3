-- All cases, with null for empty text.
SELECT nullif(COLUMNS(['document_id', 'customer_id']), ''), version,
    nullif(COLUMNS([
        'matter_tech_id', 'matter_name', 'claim_coverage', 'claim_number', 'loss_state', 'sending_firm',
        'recipient_carrier', 'assigned_attorney'
    ]), ''),
    assigned_case_collaborator,
    nullif(COLUMNS(['assigned_case_manager', 'client_id', 'client_name', 'matter_id', 'related_insurance_id']), '')
FROM raw_cases
