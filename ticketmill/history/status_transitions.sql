SELECT project_code, oldvalue AS from_status, newvalue AS to_status,
       count(*) AS moves, count(DISTINCT issueid) AS issues,
       count(*) / sum(count(*)) OVER (PARTITION BY project_code, oldvalue) AS move_share
FROM (SELECT DISTINCT * FROM changeitem)
JOIN changegroup ON changegroup.id = groupid
JOIN ${exported_issues} exported ON exported.id = issueid
WHERE field = 'status' AND oldvalue IS NOT NULL AND newvalue IS NOT NULL
GROUP BY project_code, oldvalue, newvalue
