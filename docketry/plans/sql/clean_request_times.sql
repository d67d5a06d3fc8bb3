-- Every timestamp and date cell, parsed.
WITH trimmed AS (
    SELECT *, regexp_replace(coalesce(text, ''), '{outer_space}', '', 'g') AS t
    FROM {report_cells} JOIN (DESCRIBE raw_requests) ON column_name = target_column
    WHERE column_type IN ('TIMESTAMP', 'DATE')
),
parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                THEN try_strptime(
                    regexp_extract(replace(t, 'T', ' '), '^[\d-]+( [\d:]+)?'),
                    ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']
                )
        END AS clock
    FROM trimmed
)
SELECT page_id, row_no, field_id, target_column,
    if(column_type = 'DATE', clock::DATE::TIMESTAMP, clock) AS parsed_at,
    CASE WHEN clock IS NOT NULL THEN 'parsed' WHEN t IN ('', 'NaT', 'NaN') THEN 'blank' ELSE 'invalid' END AS outcome
FROM parsed
