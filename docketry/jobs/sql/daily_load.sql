-- The summary that each source system publishes.
SELECT source_env, month, sending_firm,
    count(*) FILTER (mart = 'uploaded') AS uploaded, count(*) FILTER (mart = 'archived') AS archived
FROM {loaded_demands}
WHERE mart IS NOT NULL
GROUP BY source_env, month, sending_firm, if(sending_firm IS NULL, mart, '')
