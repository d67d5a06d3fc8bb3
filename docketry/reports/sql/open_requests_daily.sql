-- The queue of each request type, day by day.
WITH requests AS (
    SELECT coalesce(request_type, '') AS request_type, created::DATE AS opened_on, closed::DATE AS closed_on
    FROM {reportable_requests} WHERE created IS NOT NULL AND (closed < created) IS NOT TRUE
),
days AS (
    SELECT request_type,
        unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)),
        INTERVAL 1 DAY))::DATE AS calendar_day
    FROM requests GROUP BY request_type
)
SELECT request_type, calendar_day, count(*) FILTER (opened_on = calendar_day) AS opened_count,
    count(*) FILTER (closed_on = calendar_day) AS closed_count,
    count(*) FILTER (opened_on <= calendar_day AND (closed_on <= calendar_day) IS NOT TRUE) AS open_at_end
FROM days JOIN requests USING (request_type)
GROUP BY ALL
