-- Every element of the data array of a readable page.
SELECT page_id, source_env, row_no::INT AS row_no, element
FROM report_pages, unnest(json_extract(try_cast(response AS JSON), '$.data[*]')) WITH ORDINALITY AS d(element, row_no)
