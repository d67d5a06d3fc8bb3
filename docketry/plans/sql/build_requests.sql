-- Every report row as typed request columns.
WITH cells AS (
    SELECT page_id, row_no, c.target_column AS target, text, amount, parsed_at,
        regexp_extract(text, '{number}', 1) AS digits,
        if(isfinite(try_cast(digits AS DOUBLE)), try_cast(digits AS DOUBLE), NULL) AS number,
        if(number = trunc(number), try_cast(digits AS BIGINT), NULL) AS whole,
        if(kind = 'BOOLEAN', text = 'true', NULL) AS flag
    FROM {report_cells} AS c
        LEFT JOIN {clean_request_money} USING (page_id, row_no, field_id)
        LEFT JOIN {clean_request_times} USING (page_id, row_no, field_id)
    QUALIFY count(*) OVER (PARTITION BY page_id, row_no, target) = 1
)
SELECT page_id, row_no,
    max(whole) FILTER (target = 'request_id') AS request_id,
    max(parsed_at) FILTER (target = 'request_created_datetime') AS request_created_datetime,
    max(amount) FILTER (target = 'bi_per_person_limit') AS bi_per_person_limit,
    max(text) FILTER (target = 'accident_state') AS accident_state,
    max(amount) FILTER (target = 'bi_per_occurrence_limit') AS bi_per_occurrence_limit,
    max(amount) FILTER (target = 'pd_limit') AS pd_limit,
    max(text) FILTER (target = 'property_adjuster_name') AS property_adjuster_name,
    max(number) FILTER (target = 'number_of_claimants') AS number_of_claimants,
    max(text) FILTER (target = 'request_type') AS request_type,
    max(text) FILTER (target = 'claim_set_up_status') AS claim_set_up_status,
    max(text) FILTER (target = 'claim_set_up_assignee') AS claim_set_up_assignee,
    max(text) FILTER (target = 'liability_status') AS liability_status,
    max(text) FILTER (target = 'verify_adjuster_name') AS verify_adjuster_name,
    max(text) FILTER (target = 'verify_request_status') AS verify_request_status,
    max(text) FILTER (target = 'firm_name') AS firm_name,
    max(parsed_at) FILTER (target = 'verify_start_datetime') AS verify_start_datetime,
    max(parsed_at::DATE) FILTER (target = 'claim_set_up_start_date') AS claim_set_up_start_date,
    max(amount) FILTER (target = 'um_per_person_limits') AS um_per_person_limits,
    max(parsed_at::DATE) FILTER (target = 'claim_set_up_close_date') AS claim_set_up_close_date,
    max(text) FILTER (target = 'reporting_carrier') AS reporting_carrier,
    max(text) FILTER (target = 'reporting_policy_number') AS reporting_policy_number,
    max(text) FILTER (target = 'reporting_insured') AS reporting_insured,
    max(text) FILTER (target = 'reporting_claim_number') AS reporting_claim_number,
    max(text) FILTER (target = 'request_status') AS request_status,
    max(text) FILTER (target = 'um_stacking') AS um_stacking,
    max(parsed_at) FILTER (target = 'customer_close_datetime') AS customer_close_datetime,
    max(parsed_at::DATE) FILTER (target = 'date_of_loss') AS date_of_loss,
    max(flag) FILTER (target = 'exclude_from_reporting') AS exclude_from_reporting,
    max(text) FILTER (target = 'duplicateexclusion_comments') AS duplicateexclusion_comments,
    max(flag) FILTER (target = 'duplicate_request') AS duplicate_request,
    max(parsed_at) FILTER (target = 'verify_close_datetime_overide') AS verify_close_datetime_overide,
    max(text) FILTER (target = 'firm_contact_name') AS firm_contact_name,
    max(flag) FILTER (target = 'created_previous_business_day') AS created_previous_business_day,
    max(number) FILTER (target = 'claim_days_to_close') AS claim_days_to_close,
    max(text) FILTER (target = 'injury_adjuster_name') AS injury_adjuster_name,
    max(parsed_at) FILTER (target = 'verify_close_datetime') AS verify_close_datetime,
    max(number) FILTER (target = 'verify_time_open') AS verify_time_open,
    max(text) FILTER (target = 'verify_assignee') AS verify_assignee,
    max(text) FILTER (target = 'documentation_status') AS documentation_status,
    max(number) FILTER (target = 'number_of_attempts') AS number_of_attempts,
    max(number) FILTER (target = 'number_of_attempted_calls') AS number_of_attempted_calls,
    max(number) FILTER (target = 'number_of_attempted_emails') AS number_of_attempted_emails,
    max(text) FILTER (target = 'coverage_status') AS coverage_status,
    max(text) FILTER (target = 'client_names') AS client_names,
    max(amount) FILTER (target = 'um_per_occurrence_limit') AS um_per_occurrence_limit,
    max(text) FILTER (target = 'coverage') AS coverage
FROM {report_rows} LEFT JOIN cells USING (page_id, row_no)
GROUP BY page_id, row_no
