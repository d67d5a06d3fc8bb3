-- The distinct case managers of every sound document line, in order.
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY min(place)))::INT AS ordinal, name AS collaborator
FROM {named_people}
WHERE role = 'collaborator'
GROUP BY line_id, name
