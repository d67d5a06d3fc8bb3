-- The audit rows at each document's greatest time.
SELECT *,
    count(*) OVER (PARTITION BY document_id, created_ts) AS tied_rows,
    count(*) OVER (PARTITION BY document_id) AS audit_rows
FROM raw_audit
QUALIFY created_ts = max(created_ts) OVER (PARTITION BY document_id)
