SELECT issues.id, project_code, count(*) AS reopenings,
       min(changegroup.created) AS first_reopened, max(changegroup.created) AS last_reopened,
       resolution IS NOT NULL AS resolved_now
FROM ${exported_issues} issues JOIN changegroup ON issueid = issues.id
WHERE changegroup.id IN (
    SELECT groupid FROM changeitem
    WHERE field = 'resolution' AND oldvalue IS NOT NULL AND newvalue IS NULL
)
GROUP BY ALL
