-- The requests that no flag waives.
SELECT *, request_created_datetime AS created, customer_close_datetime AS closed
FROM {requests_without_nan}
WHERE exclude_from_reporting IS NOT TRUE AND duplicate_request IS NOT TRUE
