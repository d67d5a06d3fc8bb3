-- The current version of every demand.
SELECT * EXCLUDE version_rows FROM {latest_case}
