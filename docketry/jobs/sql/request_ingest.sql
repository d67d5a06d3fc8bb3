-- What the checks find in each source system's report.
WITH cells AS {report_cells},
ids AS (
    SELECT source_env, request_id, count(*) AS n FROM {build_requests} JOIN report_pages USING (page_id) GROUP BY ALL
),
stray AS (
    SELECT source_env FROM cells GROUP BY source_env, page_id, row_no HAVING count(*) > count(DISTINCT target_column)
),
counts AS (
    SELECT source_env, count(*) AS page_count, count(*) FILTER (page_status IN ('malformed', 'no_data')) AS bad_pages,
        sum(row_count)::BIGINT AS source_rows,
        (SELECT count(*) FROM stray WHERE source_env = p.source_env) AS bad_field_rows,
        (SELECT coalesce(max(n), 0) FROM ids WHERE source_env = p.source_env AND request_id IS NULL) AS null_ids,
        (SELECT count(request_id) FROM ids WHERE source_env = p.source_env AND n > 1) AS repeated_ids,
        (
            SELECT 6 - count(DISTINCT target_column) FROM cells
            WHERE source_env = p.source_env AND target_column IN (
                'customer_close_datetime', 'verify_close_datetime_overide', 'verify_start_datetime',
                'verify_close_datetime', 'claim_set_up_start_date', 'claim_set_up_close_date'
            )
        )::INT AS missing_columns
    FROM {scan_report_pages} AS p
    GROUP BY source_env
)
SELECT *, bad_pages + bad_field_rows + null_ids + repeated_ids + missing_columns = 0 AS published,
    if(published, source_rows, 0) AS stored_rows
FROM counts
