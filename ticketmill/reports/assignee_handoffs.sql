WITH routes AS (
    SELECT oldvalue AS from_key, newvalue AS to_key,
           count(DISTINCT groupid) AS handoffs, count(DISTINCT issueid) AS issues
    FROM changeitem JOIN changegroup ON id = groupid
    WHERE field = 'assignee' AND oldvalue <> newvalue AND issueid IN (SELECT id FROM issue)
    GROUP BY ALL
)
SELECT routes.from_key, routes.to_key,
       (SELECT lower_user_name FROM app_user WHERE user_key = routes.from_key) AS from_name,
       (SELECT lower_user_name FROM app_user WHERE user_key = routes.to_key) AS to_name,
       routes.handoffs, routes.issues, ifnull(back.handoffs, 0) AS reverse_handoffs
FROM routes
LEFT JOIN routes back ON back.from_key = routes.to_key AND back.to_key = routes.from_key
