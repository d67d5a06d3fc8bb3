-- Demands and closed requests per month and firm key.
WITH used AS (
    SELECT demand_uploaded_date AS happened, sending_firm AS firm, 'demand' AS kind FROM {demands_uploaded}
    UNION ALL
    SELECT customer_close_datetime, firm_name, if(exclude_from_reporting OR duplicate_request, 'waived', 'billable')
    FROM raw_requests WHERE customer_close_datetime IS NOT NULL
)
SELECT strftime(happened, '%Y-%m') AS month,
    lower(regexp_replace(coalesce(firm, ''), '[^A-Za-z0-9]', '', 'g')) AS firm_key,
    count(*) FILTER (kind = 'demand') AS demand_count, count(*) FILTER (kind = 'billable') AS billable_requests,
    count(*) FILTER (kind = 'waived') AS waived_requests
FROM used
GROUP BY ALL
