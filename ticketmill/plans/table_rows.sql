-- How many rows each exported issue has in each table of a load, where it has any.
SELECT project_code, table_name, id, count(*) AS row_count
FROM (
    SELECT 'issues' AS table_name, id FROM issue
    UNION ALL SELECT 'issues__etiquettes', id FROM ${child_labels}
    UNION ALL SELECT 'issues__commentaires', id FROM ${child_comments}
    UNION ALL SELECT 'issues__custom_fields', id FROM ${child_custom_fields}
    UNION ALL SELECT 'issues__changelog', id FROM ${child_changelog}
)
JOIN ${exported_issues} USING (id)
GROUP BY ALL
