-- The documents whose row in the uploaded mart the merge changes.
WITH old AS (SELECT document_id, to_json(mart) AS content FROM {demands_uploaded} AS mart),
new AS (SELECT document_id, to_json(mart) AS content FROM {merged_uploaded} AS mart)
SELECT document_id,
    CASE WHEN old.content IS NULL THEN 'insert' WHEN new.content IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(list_sort([
        k FOR k IN json_keys(old.content) IF json_extract(old.content, k) <> json_extract(new.content, k)
    ]), []) AS changed_columns
FROM old FULL JOIN new USING (document_id)
WHERE old.content IS DISTINCT FROM new.content
