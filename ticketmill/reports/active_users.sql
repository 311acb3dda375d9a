-- The exact figures that approx_active_users estimates.
WITH actions AS (
    SELECT project_code, date_trunc('month', done.created)::DATE AS month_start, author
    FROM (SELECT issueid, author, created FROM issue_action
          UNION ALL SELECT issueid, author, created FROM changegroup) done
    JOIN ${exported_issues} ON id = issueid
    WHERE author IS NOT NULL AND done.created IS NOT NULL
)
SELECT *, (SELECT count(DISTINCT author) FROM actions
           WHERE actions.project_code = monthly.project_code
             AND date_diff('month', actions.month_start, monthly.month_start) BETWEEN 0 AND 11)
              AS active_users_12m
FROM (
    SELECT project_code, month_start, count(*) AS actions, count(DISTINCT author) AS active_users
    FROM actions
    GROUP BY ALL
) monthly
