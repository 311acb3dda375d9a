SELECT assignee AS assignee_key, lower_user_name AS responsable,
       count(*) AS assigned_issues, count(DISTINCT project) AS projects,
       count(*) FILTER (resolution IS NULL) AS open_issues,
       count(*) FILTER (resolution IS NULL AND duedate < moment) AS overdue,
       min(created) FILTER (resolution IS NULL) AS oldest_open,
       count(resolution)
           FILTER (resolutiondate >= moment - INTERVAL 90 DAY AND resolutiondate < moment)
           AS resolved_90d
FROM (SELECT *, TIMESTAMP '2025-01-01' AS moment FROM ${exported_issues})
LEFT JOIN app_user ON user_key = assignee
WHERE assignee IS NOT NULL
GROUP BY ALL
