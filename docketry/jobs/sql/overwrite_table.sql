-- A cases table after each of three loads; the last load with rows decides its content.
WITH loads AS (
    SELECT 1 AS load_no, count(*) AS n, count(DISTINCT document_id) AS documents FROM raw_cases
    UNION ALL
    SELECT 2, count(*), count(DISTINCT document_id)
    FROM {build_cases} JOIN document_items USING (line_id) WHERE source_env = 'prod'
    UNION ALL
    SELECT 3, 0, 0
)
SELECT load_no, n AS input_rows,
    coalesce(arg_max(n, load_no) FILTER (n > 0) OVER so_far, 0) AS stored_rows,
    coalesce(arg_max(documents, load_no) FILTER (n > 0) OVER so_far, 0) AS stored_documents,
    stored_rows = n AS counts_match
FROM loads
WINDOW so_far AS (ORDER BY load_no)
