WITH issues AS (
    SELECT exported.*, ifnull(types.pname, '(none)') AS type_name,
           ifnull(statuses.pname, '(none)') AS status_name, unnest([0, 1, 2, 3]) AS depth
    FROM ${exported_issues} exported
    LEFT JOIN issue_constant types ON types.kind = 'issuetype' AND types.id = issuetype
    LEFT JOIN issue_constant statuses ON statuses.kind = 'issuestatus' AND statuses.id = issuestatus
)
SELECT depth,
       if(depth >= 1, project_code, '(all)') AS project_code,
       if(depth >= 2, type_name, '(all)') AS type_tache,
       if(depth >= 3, status_name, '(all)') AS status_tache,
       count(*) AS issues, count(resolution) AS resolved_issues,
       sum(ifnull(votes, 0))::BIGINT AS nb_votes, sum(ifnull(watches, 0))::BIGINT AS nb_observateurs
FROM issues
GROUP BY ALL
