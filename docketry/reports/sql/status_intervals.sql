-- The intervals of each demand's newest status history.
WITH newest AS (
    SELECT source_env, doc ->> '$.documentId' AS document_id, entries
    FROM {metadata_lines}
    WHERE json_type(doc, '$.documentId') = 'VARCHAR'
    QUALIFY 1 = row_number() OVER (PARTITION BY source_env, document_id ORDER BY written_at DESC, line_id DESC)
),
turns AS (
    SELECT source_env, document_id, place, entry ->> '$.documentStatus' AS status,
        try_cast(trunc(try_cast(regexp_extract(entry ->> '$.timestamp', '{number}', 1) AS DOUBLE)) AS BIGINT) AS ts
    FROM newest, unnest(entries) WITH ORDINALITY AS e(entry, place)
    WHERE json_type(entry, '$.documentStatus') = 'VARCHAR' AND ts IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY source_env, document_id ORDER BY ts, place)
)
SELECT source_env, document_id, (row_number() OVER w)::INT AS step_no, status AS document_status,
    ts AS valid_from_ts, lead(ts) OVER w AS valid_to_ts
FROM turns
WINDOW w AS (PARTITION BY source_env, document_id ORDER BY ts, place)
