SELECT issueid AS id, newvalue AS status_id, pname AS status_tache, created AS changed_at,
       count(DISTINCT groupid) OVER (PARTITION BY issueid) AS status_edits, groupid AS group_id
FROM changeitem
JOIN changegroup ON changegroup.id = groupid
LEFT JOIN issue_constant ON kind = 'issuestatus' AND issue_constant.id = newvalue
WHERE field = 'status' AND issueid IS NOT NULL AND created IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issueid ORDER BY created DESC, groupid DESC, newvalue DESC NULLS LAST
) = 1
