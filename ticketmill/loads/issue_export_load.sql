SELECT 'tracker_core' AS dataset, table_name,
       ifnull(sum(row_count), 0)::BIGINT AS row_count, count(id) AS issue_count
FROM ${table_names}
LEFT JOIN (SELECT * FROM ${table_rows} WHERE project_code = 'CORE') USING (table_name)
GROUP BY table_name
