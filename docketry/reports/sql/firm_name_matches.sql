-- The nearest known firm of each typed name, by measuring all names of about the same length.
WITH typed AS (
    SELECT lower(regexp_replace(firm_name, '[^A-Za-z0-9]', '', 'g')) AS request_firm_key, count(*) AS request_count
    FROM raw_requests WHERE request_firm_key <> '' GROUP BY ALL
),
known AS (
    SELECT DISTINCT lower(regexp_replace(sending_firm, '[^A-Za-z0-9]', '', 'g')) AS k FROM raw_cases WHERE k <> ''
),
nearest AS (
    SELECT request_firm_key, k, levenshtein(request_firm_key, k)::INT AS distance
    FROM typed JOIN known ON length(k) BETWEEN length(request_firm_key) - 2 AND length(request_firm_key) + 2
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY request_firm_key)
)
SELECT request_firm_key, request_count, min(k) AS matched_firm_key, min(distance) AS edit_distance,
    count(k) AS tied_candidates
FROM typed LEFT JOIN nearest USING (request_firm_key)
GROUP BY ALL
