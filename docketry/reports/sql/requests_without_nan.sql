-- The requests with null for NaN. Values go through text, as isnan() can miss a NaN that is read from Parquet.
SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'limit|attempt')),
    nullif(COLUMNS('limit|attempt')::VARCHAR, 'nan')::DOUBLE
FROM raw_requests
