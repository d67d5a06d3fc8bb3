-- The attachments of current versions, per customer.
WITH current AS (
    SELECT source_env, customer_id, len(files) AS n,
        [try_cast(regexp_extract(f ->> '$.sourceFileSize', '{number}', 1) AS DOUBLE) FOR f IN files] AS stated
    FROM {build_cases} JOIN {document_lines} USING (line_id, version)
    WHERE document_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY source_env, document_id ORDER BY version DESC, line_id DESC)
),
sized AS (SELECT *, [trunc(size)::BIGINT FOR size IN stated IF size >= 0 AND size < 2 ** 63] AS sizes FROM current)
SELECT source_env, coalesce(customer_id, '') AS customer_id, count(*) AS demand_count,
    sum(n)::BIGINT AS attachment_count, sum(n - len(sizes))::BIGINT AS unsized_count,
    coalesce(sum(list_sum(sizes)), 0)::BIGINT AS total_bytes, max(list_max(sizes)) AS largest_bytes
FROM sized
GROUP BY ALL
