-- The rules that each request breaks.
WITH judged AS (
    SELECT request_id,
        customer_close_datetime < request_created_datetime AS closed_before_created,
        coalesce(verify_close_datetime_overide, verify_close_datetime) < verify_start_datetime AS verify_order,
        claim_set_up_close_date < claim_set_up_start_date AS set_up_order,
        date_of_loss > request_created_datetime::DATE AS loss_after_request,
        bi_per_person_limit > bi_per_occurrence_limit AS bi_limits,
        um_per_person_limits > um_per_occurrence_limit AS um_limits,
        number_of_attempts <> number_of_attempted_calls + number_of_attempted_emails AS attempt_sum
    FROM {requests_without_nan}
)
SELECT request_id, name AS rule_name FROM (UNPIVOT judged ON * EXCLUDE request_id) WHERE value
