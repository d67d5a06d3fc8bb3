-- The state and size of every saved response.
WITH cells AS (
    SELECT page_id, count(*) AS cell_count, count(*) FILTER (coalesce(text, '') = '') AS empty_cells
    FROM {report_cells} GROUP BY page_id
),
pages AS (SELECT *, try_cast(response AS JSON) AS doc FROM report_pages)
SELECT page_id, source_env,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
        WHEN json_array_length(doc, '$.data') = 0 THEN 'empty'
        ELSE 'ok'
    END AS page_status,
    coalesce(json_array_length(doc, '$.data'), 0)::BIGINT AS row_count,
    coalesce(cell_count, 0) AS cell_count,
    coalesce(empty_cells, 0) AS empty_cells
FROM pages LEFT JOIN cells USING (page_id)
