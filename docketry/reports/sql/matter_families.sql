-- Documents joined by chains of shared matters and claims.
WITH RECURSIVE cases AS {latest_case},
holds AS (
    SELECT document_id, 'm' || matter_id AS link FROM cases WHERE matter_id <> ''
    UNION ALL
    SELECT document_id, 'c' || upper(regexp_replace(claim_number, '[^A-Za-z0-9]', '', 'g'))
    FROM cases WHERE regexp_matches(claim_number, '\d')
),
reach(document_id, relative) AS (
    SELECT document_id, document_id FROM cases
    UNION
    SELECT r.document_id, b.document_id
    FROM reach AS r JOIN holds AS a ON a.document_id = r.relative JOIN holds AS b USING (link)
),
members AS (SELECT document_id, min(relative) AS family_id FROM reach GROUP BY document_id)
SELECT document_id, family_id, count(*) OVER family AS family_size,
    count(DISTINCT sending_firm) OVER family AS firm_count
FROM members JOIN cases USING (document_id)
WINDOW family AS (PARTITION BY family_id)
