-- The invoiced months and firms whose demands the merge changes.
WITH old AS (
    SELECT strftime(demand_uploaded_date, '%Y-%m') AS month, coalesce(sending_firm, '') AS sending_firm, document_id
    FROM {demands_uploaded}
),
new AS (
    SELECT strftime(demand_uploaded_date, '%Y-%m') AS month, coalesce(sending_firm, '') AS sending_firm, document_id
    FROM {merged_uploaded}
)
SELECT month, sending_firm, count(old.document_id) AS billed, count(new.document_id) AS restated,
    count(*) - billed AS added, count(*) - restated AS removed
FROM old FULL JOIN new USING (month, sending_firm, document_id)
WHERE month < '2025-01'
GROUP BY month, sending_firm
HAVING added + removed > 0
