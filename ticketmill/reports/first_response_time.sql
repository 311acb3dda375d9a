SELECT issues.id, project_code, answers.id AS comment_id, answers.created AS responded_at,
       lower_user_name AS responder,
       (epoch_us(answers.created) - epoch_us(issues.created)) // 1000000 AS wait_seconds
FROM ${exported_issues} issues
LEFT JOIN (SELECT * FROM issue_action WHERE NOT starts_with(author, 'svc_')) answers
    ON issueid = issues.id AND answers.created >= issues.created
   AND author IS DISTINCT FROM reporter
LEFT JOIN app_user ON user_key = author
QUALIFY row_number() OVER (PARTITION BY issues.id ORDER BY answers.created, answers.id) = 1
