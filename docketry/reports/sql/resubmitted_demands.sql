-- Demands that follow another of the same firm, client and claim within 30 days.
WITH keyed AS (
    SELECT *, upper(regexp_replace(claim_number, '[^A-Za-z0-9]', '', 'g')) AS claim_key FROM {demands_uploaded}
)
SELECT document_id, lag(document_id) OVER w AS previous_document_id, sending_firm, claim_key,
    date_diff('second', lag(demand_uploaded_date) OVER w, demand_uploaded_date) AS gap_seconds
FROM keyed
WHERE regexp_matches(claim_key, '\d') AND sending_firm IS NOT NULL AND client_name IS NOT NULL
WINDOW w AS (PARTITION BY claim_key, sending_firm, client_name ORDER BY demand_uploaded_date, document_id)
QUALIFY gap_seconds <= 2592000
