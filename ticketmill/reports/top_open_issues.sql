SELECT project_code,
       (row_number() OVER (
           PARTITION BY project_code ORDER BY ifnull(votes, 0) DESC, ifnull(watches, 0) DESC, id
       ))::INT AS issue_rank,
       id, summary AS resume, ifnull(votes, 0) AS nb_votes, ifnull(watches, 0) AS nb_observateurs,
       (SELECT count(*) FROM issue_action WHERE issueid = issues.id) AS n_comments
FROM ${exported_issues} issues
WHERE resolution IS NULL
QUALIFY issue_rank <= 10
