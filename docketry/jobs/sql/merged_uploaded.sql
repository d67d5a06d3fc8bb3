-- The uploaded mart over the merged tables.
WITH new_cases AS {upsert_cases}, new_metadata AS {upsert_metadata}, new_templates AS {merged_templates}
FROM (
    WITH raw_cases AS (FROM new_cases), raw_metadata AS (FROM new_metadata), raw_templates AS (FROM new_templates)
    FROM {demands_uploaded}
)
