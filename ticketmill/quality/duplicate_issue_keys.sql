SELECT project_code, issuenum AS numero, project_code || '-' || issuenum AS issue_key,
       count(*) AS issues, list(id ORDER BY id) AS issue_ids
FROM ${exported_issues}
WHERE issuenum IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
