-- How complete each column of the raw tables is.
WITH counts AS (
    UNPIVOT (SELECT 'cases' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_cases) ON * EXCLUDE (t, n)
    UNION ALL (UNPIVOT (SELECT 'metadata' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_metadata) ON * EXCLUDE (t, n))
    UNION ALL (UNPIVOT (SELECT 'templates' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_templates)
        ON * EXCLUDE (t, n))
    UNION ALL (UNPIVOT (SELECT 'audit' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_audit) ON * EXCLUDE (t, n))
    UNION ALL (UNPIVOT (SELECT 'requests' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_requests) ON * EXCLUDE (t, n))
),
declared AS (
    SELECT 'cases' AS t, column_name AS name, row_number() OVER () AS ordinal FROM (DESCRIBE raw_cases)
    UNION ALL SELECT 'metadata', column_name, row_number() OVER () FROM (DESCRIBE raw_metadata)
    UNION ALL SELECT 'templates', column_name, row_number() OVER () FROM (DESCRIBE raw_templates)
    UNION ALL SELECT 'audit', column_name, row_number() OVER () FROM (DESCRIBE raw_audit)
    UNION ALL SELECT 'requests', column_name, row_number() OVER () FROM (DESCRIBE raw_requests)
)
SELECT t AS table_name, name AS column_name, ordinal::INT AS ordinal,
    t || '.' || name IN (
        'metadata.document_id', 'metadata.document_type', 'templates.template_id', 'templates.template_name',
        'templates.version', 'audit.audit_record_id', 'audit.document_id', 'requests.request_id'
    ) AS is_required,
    n AS row_count, n - value AS null_count
FROM declared JOIN counts USING (t, name)
