-- The documents with tied last audit rows, and whether the archived mart lists them.
SELECT document_id, created_ts, tied_rows,
    count(DISTINCT (coalesce(last_archive_reason, ''), coalesce(last_archive_comment, ''))) AS distinct_notes,
    document_id IN (SELECT document_id FROM {demands_archived}) AS blocks_now
FROM {latest_audit}
WHERE tied_rows > 1
GROUP BY 1, 2, 3
