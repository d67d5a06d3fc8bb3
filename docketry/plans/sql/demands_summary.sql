-- Uploads and archives per month and firm.
WITH uploads AS (
    SELECT strftime(demand_uploaded_date, '%Y-%m') AS month, sending_firm, count(*) AS n
    FROM {demands_uploaded} GROUP BY ALL
),
archives AS (
    SELECT strftime(demand_archived_date, '%Y-%m') AS month, sending_firm, count(*) AS n
    FROM {demands_archived} GROUP BY ALL
)
SELECT month, sending_firm, coalesce(uploads.n, 0) AS uploaded, coalesce(archives.n, 0) AS archived
FROM uploads FULL JOIN archives USING (month, sending_firm)
