-- The business days to close, per month and type.
WITH timed AS (
    SELECT strftime(created, '%Y-%m') AS month, coalesce(request_type, '') AS request_type,
        if(closed >= created, len([
            d FOR d IN generate_series(created::DATE + 1, closed::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5
        ]), NULL)::INT AS days
    FROM {reportable_requests} WHERE created IS NOT NULL
)
SELECT month, request_type, count(*) AS request_count, count(days) AS closed_count, avg(days) AS mean_business_days,
    (list(days ORDER BY days NULLS LAST))[(9 * count(days) + 9) // 10] AS p90_business_days
FROM timed
GROUP BY ALL
