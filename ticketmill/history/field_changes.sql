-- The distinct, dated changes of existing issues, numbered from 1 per issue and field.
SELECT issueid AS id, field, created AS time, oldvalue, newvalue,
       row_number() OVER (
           PARTITION BY issueid, field
           ORDER BY created, groupid, newvalue NULLS FIRST, oldvalue NULLS FIRST
       ) AS step
FROM (SELECT DISTINCT * FROM changeitem) JOIN changegroup ON changegroup.id = groupid
WHERE created IS NOT NULL
  AND field IN ('status', 'assignee', 'priority', 'resolution')
  AND issueid IN (SELECT id FROM issue)
