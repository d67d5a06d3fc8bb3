-- The summary over all rows.
FROM {demands_summary}
