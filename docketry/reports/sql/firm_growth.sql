-- Each firm's uploads month by month.
WITH counts AS (
    SELECT sending_firm, date_trunc('month', demand_uploaded_date) AS m, count(*) AS n
    FROM {demands_uploaded} WHERE sending_firm IS NOT NULL GROUP BY ALL
),
months AS (SELECT sending_firm, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM counts GROUP BY 1),
filled AS (SELECT sending_firm, m, coalesce(n, 0) AS uploaded FROM months LEFT JOIN counts USING (sending_firm, m))
SELECT sending_firm, strftime(m, '%Y-%m') AS month, uploaded, uploaded - lag(uploaded) OVER w AS month_change,
    uploaded / nullif(lag(uploaded, 12) OVER w, 0) AS year_ratio,
    (sum(uploaded) OVER (w ROWS 11 PRECEDING))::BIGINT AS trailing_year
FROM filled
WINDOW w AS (PARTITION BY sending_firm ORDER BY m)
