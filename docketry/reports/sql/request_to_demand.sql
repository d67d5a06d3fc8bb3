-- The demands of each request's claim in the year after it.
WITH requests AS (
    SELECT request_id, request_created_datetime AS created,
        upper(regexp_replace(reporting_claim_number, '[^A-Za-z0-9]', '', 'g')) AS wanted
    FROM raw_requests WHERE exclude_from_reporting IS NOT TRUE AND duplicate_request IS NOT TRUE
),
demands AS (
    SELECT document_id, demand_uploaded_date AS uploaded,
        upper(regexp_replace(claim_number, '[^A-Za-z0-9]', '', 'g')) AS claim
    FROM {demands_uploaded} WHERE regexp_matches(claim_number, '\d')
)
SELECT request_id, count(document_id) AS demand_count,
    first(document_id ORDER BY uploaded, document_id) AS first_document_id,
    min((epoch_us(uploaded) - epoch_us(created)) // 86400000000)::INT AS days_to_demand
FROM requests LEFT JOIN demands ON claim = wanted AND uploaded BETWEEN created AND created + INTERVAL 365 DAY
GROUP BY request_id
