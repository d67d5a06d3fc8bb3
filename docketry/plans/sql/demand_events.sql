-- The metadata row that stands for each document's upload and for its archive, and whether it is billed.
WITH templates AS {latest_template},
events AS (
    SELECT 'upload' AS event, * FROM raw_metadata WHERE demand_uploaded_ts IS NOT NULL
    UNION ALL
    SELECT 'archive', * FROM raw_metadata WHERE demand_archived_ts IS NOT NULL
)
SELECT event, document_id, client_level_flag,
    make_timestamp(demand_uploaded_ts * 1000000) AS demand_uploaded_date,
    make_timestamp(demand_archived_ts * 1000000) AS demand_archived_date,
    coalesce(client_level_flag = 'NO', demand_template_id = '', true) AS billed
FROM events LEFT JOIN templates ON demand_template_id = template_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY event, document_id
    ORDER BY document_type, receipt_ack_ts NULLS FIRST, demand_is_deliverable NULLS FIRST,
        demand_template_id NULLS FIRST, demand_template_pinned_version NULLS FIRST,
        demand_uploaded_ts NULLS FIRST, demand_archived_ts NULLS FIRST
)
