-- The summary at six levels.
WITH months AS (
    SELECT *, coalesce(sending_firm, '') AS f, month[:4] AS y, y || '-Q' || quarter((month || '-01')::DATE) AS q
    FROM {demands_summary}
),
levels AS (
    SELECT unnest(['firm_quarter', 'firm_year', 'firm', 'quarter', 'year', 'total']) AS grain,
        unnest([q, y, '', q, y, '']) AS period, unnest([f, f, f, '', '', '']) AS sending_firm, uploaded, archived
    FROM months
)
SELECT grain, period, sending_firm, sum(uploaded)::BIGINT AS uploaded, sum(archived)::BIGINT AS archived
FROM levels
GROUP BY ALL
