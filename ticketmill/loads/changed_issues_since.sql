SELECT id, project_code,
       greatest(created, updated,
                (SELECT max(greatest(a.created, a.updated)) FROM issue_action a
                 WHERE issueid = issues.id),
                (SELECT max(g.created) FROM changegroup g WHERE issueid = issues.id))
           AS last_activity,
       updated IS NULL OR updated < TIMESTAMP '2024-10-01' AS missed_by_updated
FROM ${exported_issues} issues
WHERE last_activity >= TIMESTAMP '2024-10-01'
