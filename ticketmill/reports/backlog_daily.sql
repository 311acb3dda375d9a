WITH calendar AS (
    SELECT id AS project, pkey,
           unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS report_date
    FROM project
),
issues AS (
    SELECT project, created::DATE AS opened, resolutiondate::DATE AS closed
    FROM issue
    WHERE created IS NOT NULL AND (resolutiondate IS NULL OR resolutiondate >= created)
)
SELECT pkey AS project_code, report_date,
       count(*) FILTER (opened = report_date) AS created_issues,
       count(*) FILTER (closed = report_date) AS resolved_issues,
       count(*) FILTER (opened <= report_date AND (closed IS NULL OR closed > report_date))
           AS open_issues
FROM calendar LEFT JOIN issues USING (project)
GROUP BY ALL
