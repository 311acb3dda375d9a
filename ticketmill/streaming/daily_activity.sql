SELECT project_code, written.created::DATE AS activity_date, count(*) AS comments,
       count(*) FILTER (starts_with(author, 'svc_')) AS service_comments,
       max(written.created) AS last_comment
FROM issue_action written JOIN ${exported_issues} issues ON issues.id = issueid
WHERE written.created IS NOT NULL
GROUP BY ALL
