-- How fast each carrier confirms receipt.
WITH times AS (
    SELECT document_id, min(demand_uploaded_ts) AS uploaded, min(receipt_ack_ts) - uploaded AS wait
    FROM raw_metadata GROUP BY document_id HAVING uploaded IS NOT NULL
),
carriers AS (
    SELECT coalesce(recipient_carrier, '') AS recipient_carrier,
        year(make_timestamp(uploaded * 1000000))::INT AS upload_year,
        count(*) AS demand_count, count(*) FILTER (wait >= 0) AS acknowledged,
        count(*) FILTER (wait < 0) AS out_of_order,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM {latest_case} JOIN times USING (document_id)
    GROUP BY ALL
)
SELECT * EXCLUDE waits, waits[(acknowledged + 1) // 2] AS median_seconds,
    waits[(9 * acknowledged + 9) // 10] AS p90_seconds
FROM carriers
