-- Every policy limit cell, parsed.
WITH bare AS (
    SELECT *, translate(text, '$,', '') AS rest, try_cast(regexp_extract(rest, '{number}', 1) AS DOUBLE) AS number
    FROM {report_cells} WHERE target_column LIKE '%limit%'
)
SELECT page_id, row_no, field_id, target_column, if(isfinite(number), number, NULL) AS amount,
    CASE
        WHEN isfinite(number) THEN 'parsed'
        WHEN regexp_full_match(coalesce(rest, ''), '{space}*') THEN 'blank'
        ELSE 'invalid'
    END AS outcome
FROM bare
