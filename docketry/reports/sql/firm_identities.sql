-- Accounts joined by chains of shared names.
WITH RECURSIVE spelt AS (
    SELECT DISTINCT customer_id, nullif(lower(regexp_replace(sending_firm, '[^A-Za-z0-9]', '', 'g')), '') AS name
    FROM raw_cases WHERE customer_id IS NOT NULL
),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM spelt
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach AS r JOIN spelt AS a ON a.customer_id = r.other JOIN spelt AS b USING (name)
)
SELECT r.customer_id, min(other) AS identity_id, count(DISTINCT other) AS account_count,
    count(DISTINCT name) AS name_count
FROM reach AS r JOIN spelt ON spelt.customer_id = r.other
GROUP BY r.customer_id
