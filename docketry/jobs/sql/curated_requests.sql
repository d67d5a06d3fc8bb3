-- All requests, unchanged.
SELECT * FROM raw_requests
