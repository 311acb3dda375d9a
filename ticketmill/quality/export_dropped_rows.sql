WITH source_rows (source_table, issue_id, first_fault, last_fault) AS (
    SELECT 'issue', id, NULL, NULL FROM issue
    UNION ALL
    SELECT 'issue_action', issueid, NULL, NULL FROM issue_action
    UNION ALL
    SELECT 'issue_label', issue, NULL, NULL FROM issue_label
    UNION ALL
    SELECT 'customfieldvalue', issue, NULL,
           if(customfield IN (SELECT id FROM customfield), NULL, 'no_field')
    FROM customfieldvalue
    UNION ALL
    SELECT 'changegroup', issueid, NULL,
           if(id IN (SELECT groupid FROM changeitem), NULL, 'no_items')
    FROM changegroup
    UNION ALL
    SELECT 'changeitem', issueid, if(id IS NULL, 'no_group', NULL), NULL
    FROM changeitem LEFT JOIN changegroup ON id = groupid
)
SELECT source_table,
       coalesce(first_fault, if(issue.id IS NULL, 'no_issue', NULL),
                if(project.id IS NULL, 'no_project', NULL), last_fault, 'exported') AS outcome,
       count(*) AS row_count
FROM source_rows
LEFT JOIN issue ON issue.id = issue_id
LEFT JOIN project ON project.id = issue.project
GROUP BY ALL
