SELECT pkey AS project_code, names.table_name,
       ifnull(sum(row_count), 0)::BIGINT AS row_count,
       issues - count(found.id) AS issues_without,
       ifnull(max(row_count), 0) AS max_per_issue
FROM (
    SELECT pkey, (SELECT count(*) FROM issue WHERE issue.project = project.id) AS issues,
           unnest((SELECT list(table_name) FROM ${table_names})) AS table_name
    FROM project
) names
LEFT JOIN ${table_rows} found ON (found.project_code, found.table_name) = (pkey, names.table_name)
GROUP BY pkey, names.table_name, issues
