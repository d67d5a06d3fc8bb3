-- The size of each mart, and its repeated keys.
WITH keys AS (
    SELECT 'demands_archived' AS mart, document_id || demand_archived_date AS key FROM {demands_archived}
    UNION ALL SELECT 'demands_uploaded', document_id || demand_uploaded_date FROM {demands_uploaded}
    UNION ALL SELECT 'curated_requests', request_id::VARCHAR FROM raw_requests
    UNION ALL SELECT 'demands_summary', month || sending_firm FROM {demands_summary}
),
held AS (SELECT mart, key, count(*) AS n FROM keys GROUP BY ALL),
counts AS (
    SELECT mart, coalesce(sum(n), 0)::BIGINT AS built_rows, count(key) FILTER (n > 1) AS repeated_keys
    FROM unnest(['demands_archived', 'demands_uploaded', 'curated_requests', 'demands_summary']) AS marts(mart)
        LEFT JOIN held USING (mart)
    GROUP BY mart
)
SELECT *, max(repeated_keys) OVER () = 0 AS published, if(published, built_rows, 0) AS visible_rows FROM counts
