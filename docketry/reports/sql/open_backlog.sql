-- The open demands at each month's end, by age.
WITH uploaded AS {demands_uploaded},
months AS (
    SELECT DISTINCT strftime(demand_uploaded_date, '%Y-%m') AS month,
        date_trunc('month', demand_uploaded_date) + INTERVAL 1 MONTH AS cutoff
    FROM uploaded
),
aged AS (
    SELECT month, coalesce(sending_firm, '') AS sending_firm,
        date_diff('second', demand_uploaded_date, cutoff) / 86400 AS age
    FROM uploaded JOIN months ON demand_uploaded_date < cutoff AND cutoff <= coalesce(demand_archived_date, 'infinity')
)
SELECT month, sending_firm, count(*) AS open_demands, count(*) FILTER (age <= 30) AS up_to_30_days,
    count(*) FILTER (age > 30 AND age <= 90) AS up_to_90_days, count(*) FILTER (age > 90) AS over_90_days
FROM aged
GROUP BY ALL
