-- Every metadata line, parsed, with the times of its receipts and archives and its outcome.
WITH parsed AS (
    SELECT *, try_cast(item AS JSON) AS doc, json_extract(doc, '$.documentStatusHistory[*]') AS entries
    FROM metadata_items
),
timed AS (
    SELECT *, [
        [
            try_cast(trunc(try_cast(regexp_extract(e ->> '$.timestamp', '{number}', 1) AS DOUBLE)) AS BIGINT)
            FOR e IN entries IF (e ->> '$.documentStatus') = status AND (e ->> '$.timestamp') IS NOT NULL
        ] FOR status IN ['DocumentReceived', 'DocumentArchived']
    ] AS times
    FROM parsed
)
SELECT line_id, source_env, doc, entries, written_at, times[1] AS received, times[2] AS archived,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN list_contains([json_type(e) = 'OBJECT' FOR e IN entries], false) THEN 'bad_history_entry'
        WHEN list_count(flatten(times)) < len(flatten(times)) THEN 'bad_status_time'
    END AS reject_reason,
    if(reject_reason LIKE 'bad%', 'rejected', coalesce(reject_reason, 'built')) AS outcome
FROM timed
