SELECT id, project_name AS project, project_code, issuenum AS numero,
       (SELECT pname FROM issue_constant c WHERE (kind, c.id) = ('priority', priority))
           AS type_urgence,
       (SELECT pname FROM issue_constant c WHERE (kind, c.id) = ('issuetype', issuetype))
           AS type_tache,
       (SELECT pstyle FROM issue_constant c WHERE (kind, c.id) = ('issuetype', issuetype))
           AS sous_type_tache,
       summary AS resume,
       (SELECT pname FROM issue_constant c WHERE (kind, c.id) = ('issuestatus', issuestatus))
           AS status_tache,
       (SELECT lower_user_name FROM app_user WHERE user_key = creator) AS createur,
       (SELECT lower_user_name FROM app_user WHERE user_key = reporter) AS rapporteur,
       (SELECT lower_user_name FROM app_user WHERE user_key = assignee) AS responsable,
       (SELECT pname FROM issue_constant c WHERE (kind, c.id) = ('resolution', issues.resolution))
           AS resolution,
       (SELECT levelname FROM security_level s WHERE s.id = securitylevel) AS niveau_securite,
       ifnull(votes, 0) AS nb_votes, ifnull(watches, 0) AS nb_observateurs,
       description, priority AS priorite, created AS create_date, updated AS update_date,
       resolutiondate AS resolution_date, duedate AS echeance_date
FROM ${exported_issues} issues
