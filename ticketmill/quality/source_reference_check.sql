WITH links (reference, target, cells) AS (
    SELECT 'issue.project', 'project', list(project::VARCHAR) FROM issue
    UNION ALL SELECT 'issue.issuetype', 'issuetype', list(issuetype) FROM issue
    UNION ALL SELECT 'issue.issuestatus', 'issuestatus', list(issuestatus) FROM issue
    UNION ALL SELECT 'issue.priority', 'priority', list(priority) FROM issue
    UNION ALL SELECT 'issue.resolution', 'resolution', list(resolution) FROM issue
    UNION ALL SELECT 'issue.securitylevel', 'level', list(securitylevel::VARCHAR) FROM issue
    UNION ALL SELECT 'issue.creator', 'user', list(creator) FROM issue
    UNION ALL SELECT 'issue.reporter', 'user', list(reporter) FROM issue
    UNION ALL SELECT 'issue.assignee', 'user', list(assignee) FROM issue
    UNION ALL SELECT 'issue_action.issueid', 'issue', list(issueid::VARCHAR) FROM issue_action
    UNION ALL SELECT 'issue_action.author', 'user', list(author) FROM issue_action
    UNION ALL SELECT 'issue_label.issue', 'issue', list(issue::VARCHAR) FROM issue_label
    UNION ALL SELECT 'customfieldvalue.issue', 'issue', list(issue::VARCHAR) FROM customfieldvalue
    UNION ALL SELECT 'customfieldvalue.customfield', 'field', list(customfield::VARCHAR)
              FROM customfieldvalue
    UNION ALL SELECT 'changegroup.issueid', 'issue', list(issueid::VARCHAR) FROM changegroup
    UNION ALL SELECT 'changegroup.author', 'user', list(author) FROM changegroup
    UNION ALL SELECT 'changeitem.groupid', 'group', list(groupid::VARCHAR) FROM changeitem
),
targets (target, cell) AS (
    SELECT kind, id FROM issue_constant
    UNION ALL SELECT 'project', id::VARCHAR FROM project
    UNION ALL SELECT 'level', id::VARCHAR FROM security_level
    UNION ALL SELECT 'user', user_key FROM app_user
    UNION ALL SELECT 'issue', id::VARCHAR FROM issue
    UNION ALL SELECT 'field', id::VARCHAR FROM customfield
    UNION ALL SELECT 'group', id::VARCHAR FROM changegroup
),
dangling AS (
    SELECT reference, count(cell) AS total, count(DISTINCT cell) AS different
    FROM (SELECT reference, target, unnest(cells) AS cell FROM links)
    ANTI JOIN targets USING (target, cell)
    GROUP BY reference
)
SELECT reference, ifnull(len(cells), 0) AS row_count,
       ifnull(len(cells) - list_count(cells), 0) AS null_count,
       ifnull(total, 0) AS dangling_count, ifnull(different, 0) AS dangling_values
FROM links LEFT JOIN dangling USING (reference)
