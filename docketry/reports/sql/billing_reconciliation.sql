-- All uploads of each month and firm, by what becomes of them.
SELECT strftime(demand_uploaded_date, '%Y-%m') AS month, coalesce(c.sending_firm, '') AS sending_firm,
    count(*) AS uploads,
    count(*) FILTER (exclusion_reason = 'no_case') AS no_case,
    count(*) FILTER (exclusion_reason = 'unknown_template') AS unknown_template,
    count(*) FILTER (exclusion_reason = 'client_template') AS client_template,
    count(*) FILTER (exclusion_reason IS NULL) AS billed
FROM {demand_events}
    LEFT JOIN {latest_case} AS c USING (document_id)
    LEFT JOIN {demand_exclusions} USING (document_id)
WHERE event = 'upload'
GROUP BY 1, 2
