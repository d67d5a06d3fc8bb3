-- The monthly work of each set-up assignee.
WITH assigned AS (
    SELECT *, try_cast(claim_set_up_assignee AS JSON) AS who, who ->> '$.id' AS assignee_id
    FROM {requests_without_nan} WHERE claim_set_up_start_date IS NOT NULL AND json_type(who, '$.id') = 'VARCHAR'
),
named AS (
    SELECT *, first(who ->> '$.name') OVER (PARTITION BY assignee_id ORDER BY request_id DESC) AS assignee_name
    FROM assigned
)
SELECT strftime(claim_set_up_start_date, '%Y-%m') AS month, assignee_id, assignee_name, count(*) AS request_count,
    count(claim_set_up_close_date) AS completed,
    coalesce(sum(number_of_attempted_calls), 0) AS calls,
    coalesce(sum(number_of_attempted_emails), 0) AS emails
FROM named
GROUP BY ALL
