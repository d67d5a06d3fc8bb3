-- The share of demands still open after each duration, observed until the start of 2025.
WITH durations AS (
    SELECT coalesce(claim_coverage, '') AS claim_coverage,
        (date_diff('second', demand_uploaded_date, least(demand_archived_date, TIMESTAMP '2025-01-01')) // 86400)::INT
            AS days_open,
        count(*) AS n, count(*) FILTER (demand_archived_date < '2025-01-01') AS archived
    FROM {demands_uploaded}
    WHERE demand_uploaded_date < '2025-01-01' AND (demand_archived_date < demand_uploaded_date) IS NOT TRUE
    GROUP BY ALL
),
risks AS (
    SELECT *, (sum(n) OVER (PARTITION BY claim_coverage ORDER BY days_open DESC))::BIGINT AS at_risk FROM durations
)
SELECT claim_coverage, days_open, at_risk, archived,
    product(1 - archived / at_risk) OVER (PARTITION BY claim_coverage ORDER BY days_open) AS still_open
FROM risks
WHERE archived > 0
