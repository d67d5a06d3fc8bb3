-- The column name that each field label gives.
WITH split AS (
    SELECT field_id, regexp_extract_all(lower(regexp_replace(field_label, '[^A-Za-z0-9 ]', '', 'g')), '[^ ]+') AS words
    FROM report_fields
),
named AS (
    SELECT field_id, concat(words[1], array_to_string([upper(w[1]) || w[2:] FOR w IN words[2:]], '')) AS camel_name,
        lower(regexp_replace(camel_name, '([A-Z])', '_\1', 'g')) AS snake_name
    FROM split
)
SELECT field_id, camel_name, column_name AS target_column,
    count(*) OVER (PARTITION BY lower(camel_name)) > 1 AS collides
FROM named LEFT JOIN (DESCRIBE raw_requests) ON column_name = snake_name
