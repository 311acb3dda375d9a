WITH sets (source_table, issue_id, copies) AS (
    SELECT 'issue_action', issueid, count(*) FROM issue_action
    GROUP BY issueid, author, created, updated, actionbody
    UNION ALL
    SELECT 'issue_label', issue, count(*) FROM issue_label GROUP BY issue, labeltext
    UNION ALL
    SELECT 'customfieldvalue', issue, count(*) FROM customfieldvalue
    GROUP BY issue, customfield, stringvalue, numbervalue, textvalue, datevalue
    UNION ALL
    SELECT 'changeitem', issueid, count(*) FROM changeitem JOIN changegroup ON id = groupid
    GROUP BY issueid, groupid, field, oldvalue, oldstring, newvalue, newstring
)
SELECT source_table, issue_id, sum(copies)::BIGINT AS row_count,
       sum(copies - 1)::BIGINT AS surplus_rows, max(copies) AS max_copies
FROM sets
WHERE issue_id IS NOT NULL
GROUP BY ALL
HAVING max(copies) > 1
