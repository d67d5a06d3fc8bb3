-- Every cell of every report row, with the column that it fills.
WITH cells AS (
    SELECT *, unnest(json_keys(element)) AS field_id, unnest(json_extract(element, '$.*')) AS cell FROM {report_rows}
)
SELECT page_id, source_env, row_no, field_id, target_column, cell ->> '$.value' AS text,
    json_type(cell, '$.value') AS kind
FROM cells LEFT JOIN {normalize_field_labels} USING (field_id)
