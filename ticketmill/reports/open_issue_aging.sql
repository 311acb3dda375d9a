WITH aged AS (
    SELECT *, TIMESTAMP '2025-01-01' AS moment,
           (epoch_us(moment) - epoch_us(created)) // 86400000000 AS age
    FROM ${exported_issues}
    WHERE resolution IS NULL
)
SELECT project_code,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' WHEN age > 365 THEN '366+' ELSE 'unknown' END AS age_band,
       count(*) AS open_issues,
       count(*) FILTER (duedate < moment) AS overdue,
       count(*) FILTER (assignee IS NULL) AS unassigned,
       count(*) FILTER (updated IS NULL OR updated < moment - INTERVAL 90 DAY) AS stale
FROM aged
GROUP BY ALL
