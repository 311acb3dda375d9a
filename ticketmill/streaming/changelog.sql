SELECT issueid AS id, groupid AS group_id, created AS date, lower_user_name AS auteur,
       changeitem.* EXCLUDE (groupid)
FROM changeitem
JOIN changegroup ON changegroup.id = groupid
LEFT JOIN app_user ON user_key = author
WHERE issueid IN (SELECT id FROM ${exported_issues})
