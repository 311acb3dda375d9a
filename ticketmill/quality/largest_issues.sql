WITH elements (id, text) AS (
    SELECT issue, labeltext FROM issue_label
    UNION ALL
    SELECT issueid, actionbody FROM issue_action
    UNION ALL
    SELECT issue, concat(stringvalue, textvalue) FROM customfieldvalue
    WHERE customfield IN (SELECT id FROM customfield)
    UNION ALL
    SELECT issueid, concat(oldvalue, oldstring, newvalue, newstring)
    FROM changeitem JOIN changegroup ON id = groupid
),
sizes AS (
    SELECT issues.id, project_code,
           (strlen(concat(summary, description)) + ifnull(sum(strlen(text)), 0))::BIGINT
               AS text_bytes,
           count(elements.id) AS element_count
    FROM ${exported_issues} issues LEFT JOIN elements ON elements.id = issues.id
    GROUP BY issues.id, project_code, summary, description
)
SELECT (row_number() OVER (ORDER BY text_bytes DESC, id))::INT AS size_rank, *
FROM sizes
QUALIFY size_rank <= 100
