WITH monthly AS (
    SELECT project_code, date_trunc('month', resolutiondate)::DATE AS month_start,
           count(*) AS resolved_issues, count(story_points) AS estimated_issues,
           ifnull(sum(story_points), 0) AS points
    FROM issue JOIN ${custom_fields_wide} USING (id)
    WHERE resolutiondate IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT sum(points) FROM monthly earlier
           WHERE earlier.project_code = monthly.project_code
             AND date_diff('month', earlier.month_start, monthly.month_start) BETWEEN 0 AND 2)
              AS points_3m
FROM monthly
