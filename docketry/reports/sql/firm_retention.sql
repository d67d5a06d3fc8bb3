-- The active firms of each cohort, month by month.
WITH dated AS (
    SELECT sending_firm, demand_uploaded_date,
        date_trunc('month', min(demand_uploaded_date) OVER (PARTITION BY sending_firm)) AS cohort
    FROM {demands_uploaded} WHERE sending_firm IS NOT NULL
),
sized AS (SELECT *, count(DISTINCT sending_firm) OVER (PARTITION BY cohort) AS cohort_firms FROM dated)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, demand_uploaded_date)::INT AS months_since,
    cohort_firms, count(DISTINCT sending_firm) AS active_firms, count(*) AS uploaded,
    active_firms / cohort_firms AS retention
FROM sized
GROUP BY 1, 2, 3
