-- Why known documents are not in the uploaded mart.
SELECT document_id,
    CASE
        WHEN version_rows IS NULL THEN 'no_case'
        WHEN described.document_id IS NULL THEN 'no_metadata'
        WHEN event IS NULL THEN 'no_upload_time'
        WHEN client_level_flag IS NULL THEN 'unknown_template'
        ELSE 'client_template'
    END AS exclusion_reason,
    sending_firm
FROM {latest_case}
    FULL JOIN (SELECT DISTINCT document_id FROM raw_metadata) AS described USING (document_id)
    LEFT JOIN (FROM {demand_events} WHERE event = 'upload') USING (document_id)
WHERE document_id NOT IN (SELECT document_id FROM {demands_uploaded})
